WITH {clean_interactions}
SELECT song_id, count(*) AS user_count, sum(plays)::BIGINT AS play_count FROM clean GROUP BY song_id
