WITH {clean_interactions}
SELECT 'raw' AS stage, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs
FROM play_counts
UNION ALL
SELECT 'clean', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM clean
