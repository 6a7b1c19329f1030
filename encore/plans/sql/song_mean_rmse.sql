WITH {clean_interactions},
means AS (SELECT song_id, avg(plays::DOUBLE) AS prediction FROM repaired WHERE split = 'train' GROUP BY song_id)
SELECT count(*) AS rows, sqrt(avg(power(r.plays - m.prediction, 2))) AS rmse
FROM repaired r JOIN means m ON m.song_id = r.song_id WHERE r.split = 'test'
