WITH {clean_interactions},
users AS (SELECT user_id, count(*) AS song_count, sum(plays)::BIGINT AS play_count FROM clean GROUP BY user_id),
songs AS (SELECT song_id, count(*) AS user_count, sum(plays)::BIGINT AS play_count FROM clean GROUP BY song_id),
m AS (
    SELECT 'user_song_count' AS measure, song_count::BIGINT AS value FROM users
    UNION ALL SELECT 'user_play_count', play_count FROM users
    UNION ALL SELECT 'song_user_count', user_count::BIGINT FROM songs
    UNION ALL SELECT 'song_play_count', play_count FROM songs
)
SELECT measure, count(value) AS n, avg(value::DOUBLE) AS mean, stddev_samp(value::DOUBLE) AS stddev,
       min(value)::BIGINT AS min, max(value)::BIGINT AS max
FROM m GROUP BY measure
