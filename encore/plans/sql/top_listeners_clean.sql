WITH {clean_interactions},
users AS (SELECT user_id, count(*) AS song_count, sum(plays)::BIGINT AS play_count FROM clean GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY play_count DESC, user_id))::INTEGER AS rank, user_id, song_count, play_count
FROM users ORDER BY play_count DESC, user_id LIMIT 10
