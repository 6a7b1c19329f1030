WITH {clean_interactions},
cold_after AS (
    SELECT * FROM repaired s WHERE split = 'test'
      AND NOT EXISTS (SELECT 1 FROM repaired t WHERE t.split = 'train' AND t.user_id = s.user_id)
)
SELECT 'pruned' AS stage, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs FROM pruned
UNION ALL SELECT 'train_before_repair', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM split WHERE split = 'train'
UNION ALL SELECT 'test_before_repair', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM split WHERE split = 'test'
UNION ALL SELECT 'cold_before_repair', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM cold
UNION ALL SELECT 'train_after_repair', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM repaired WHERE split = 'train'
UNION ALL SELECT 'test_after_repair', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM repaired WHERE split = 'test'
UNION ALL SELECT 'cold_after_repair', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM cold_after
