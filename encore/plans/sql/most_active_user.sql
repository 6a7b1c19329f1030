WITH {clean_interactions},
users AS (SELECT user_id, count(*) AS song_count, sum(plays)::BIGINT AS play_count FROM clean GROUP BY user_id)
SELECT user_id, play_count AS total_plays, song_count AS distinct_songs
FROM users ORDER BY play_count DESC, user_id LIMIT 1
