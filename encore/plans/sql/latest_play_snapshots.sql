WITH u AS (SELECT DISTINCT user_id, song_id, plays, logged_at FROM play_updates WHERE regexp_full_match(user_id, '[0-9a-f]{40}') AND regexp_full_match(song_id, 'SO[A-Z0-9]{16}') AND coalesce(plays >= 1, false)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, song_id ORDER BY logged_at DESC, plays DESC) AS r,
                  count(*) OVER (PARTITION BY user_id, song_id) AS snapshots FROM u)
SELECT user_id, song_id, plays, logged_at, snapshots FROM ranked WHERE r = 1
