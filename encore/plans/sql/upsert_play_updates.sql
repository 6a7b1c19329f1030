WITH {clean_interactions},
upd AS (SELECT user_id, song_id, plays, logged_at FROM play_updates
        WHERE regexp_full_match(user_id, '[0-9a-f]{40}') AND regexp_full_match(song_id, 'SO[A-Z0-9]{16}') AND coalesce(plays >= 1, false) AND song_id NOT IN (SELECT song_id FROM blocked)),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, song_id ORDER BY logged_at DESC, plays DESC) AS r
                     FROM upd) WHERE r = 1)
SELECT coalesce(c.user_id, w.user_id) AS user_id, coalesce(c.song_id, w.song_id) AS song_id,
       coalesce(w.plays, c.plays) AS plays, w.logged_at AS updated_at
FROM clean c FULL OUTER JOIN w ON w.user_id = c.user_id AND w.song_id = c.song_id
