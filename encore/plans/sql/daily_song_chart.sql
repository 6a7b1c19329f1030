WITH {clean_interactions},
u AS (SELECT user_id, song_id, logged_at, max(plays)::BIGINT AS plays FROM play_updates
      WHERE regexp_full_match(user_id, '[0-9a-f]{40}') AND regexp_full_match(song_id, 'SO[A-Z0-9]{16}') AND coalesce(plays >= 1, false)
        AND song_id NOT IN (SELECT song_id FROM blocked)
      GROUP BY ALL),
g AS (SELECT *, lag(plays) OVER (PARTITION BY user_id, song_id ORDER BY logged_at) AS before FROM u),
s AS (SELECT CAST(logged_at AS DATE) AS day, song_id, user_id, CASE WHEN plays < before THEN plays ELSE plays - before END AS gain FROM g),
d AS (SELECT day, song_id, sum(gain)::BIGINT AS plays_gained, count(DISTINCT user_id) AS listeners FROM s WHERE gain > 0 GROUP BY ALL)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY plays_gained DESC, song_id) AS rank, song_id, plays_gained, listeners FROM d
