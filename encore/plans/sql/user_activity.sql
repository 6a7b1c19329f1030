WITH {clean_interactions}
SELECT user_id, count(*) AS song_count FROM clean GROUP BY user_id
