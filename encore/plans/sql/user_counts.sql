WITH {clean_interactions}
SELECT user_id, count(*) AS song_count, sum(plays)::BIGINT AS play_count FROM clean GROUP BY user_id
