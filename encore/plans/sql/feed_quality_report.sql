WITH f AS (SELECT *, CAST(logged_at AS DATE) AS day, coalesce(regexp_full_match(user_id, '[0-9a-f]{40}') AND regexp_full_match(song_id, 'SO[A-Z0-9]{16}') AND coalesce(plays >= 1, false), false) AS ok FROM play_updates),
t AS (SELECT day, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS unusable FROM f GROUP BY day),
d AS (SELECT day, count(*) AS nd FROM (SELECT DISTINCT user_id, song_id, plays, logged_at, day FROM f) GROUP BY day),
g AS (SELECT DISTINCT user_id, song_id, plays, logged_at FROM f WHERE ok),
r AS (SELECT CAST(a.logged_at AS DATE) AS day, count(*) AS regressions FROM g a
      WHERE EXISTS (SELECT 1 FROM g b WHERE b.user_id = a.user_id AND b.song_id = a.song_id
                                       AND b.logged_at < a.logged_at AND b.plays > a.plays)
      GROUP BY 1)
SELECT t.day, t.rows, t.unusable, t.rows - d.nd AS redelivered, coalesce(r.regressions, 0)::BIGINT AS regressions
FROM t JOIN d ON d.day = t.day LEFT JOIN r ON r.day = t.day
