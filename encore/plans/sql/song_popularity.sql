WITH {clean_interactions}
SELECT song_id, sum(plays)::BIGINT AS play_count FROM clean GROUP BY song_id
