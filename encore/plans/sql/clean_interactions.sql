mismatch_lines AS (
    SELECT line_id, regexp_replace(line, '\r$', '') AS l
    FROM match_log WHERE source = 'mismatches'
),
mismatch_split AS (
    SELECT line_id, substr(l, 9, 18) AS song_id, substr(l, 28, 18) AS track_id,
           string_split(substr(l, 48), '  !=  ') AS sides
    FROM mismatch_lines WHERE starts_with(l, 'ERROR: ')
),
mismatch_records AS (
    SELECT line_id, song_id, track_id,
           CASE WHEN ok THEN string_split(sides[1], '  -  ')[1] END AS song_artist,
           CASE WHEN ok THEN string_split(sides[1], '  -  ')[2] END AS song_title,
           CASE WHEN ok THEN string_split(sides[2], '  -  ')[1] END AS track_artist,
           CASE WHEN ok THEN string_split(sides[2], '  -  ')[2] END AS track_title,
           ok AS well_formed
    FROM (SELECT *, len(sides) = 2 AND len(string_split(sides[1], '  -  ')) = 2
                    AND len(string_split(sides[2], '  -  ')) = 2 AS ok
          FROM mismatch_split)
),
accepted_lines AS (
    SELECT line_id, regexp_replace(line, '\r$', '') AS l
    FROM match_log WHERE source = 'accepted'
),
accepted_split AS (
    SELECT line_id, substr(l, 11, 18) AS song_id, substr(l, 30, 18) AS track_id,
           string_split(substr(l, 50), '  !=  ') AS sides
    FROM accepted_lines WHERE starts_with(l, '< ERROR: ')
),
accepted_records AS (
    SELECT line_id, song_id, track_id,
           CASE WHEN ok THEN string_split(sides[1], '  -  ')[1] END AS song_artist,
           CASE WHEN ok THEN string_split(sides[1], '  -  ')[2] END AS song_title,
           CASE WHEN ok THEN string_split(sides[2], '  -  ')[1] END AS track_artist,
           CASE WHEN ok THEN string_split(sides[2], '  -  ')[2] END AS track_title,
           ok AS well_formed
    FROM (SELECT *, len(sides) = 2 AND len(string_split(sides[1], '  -  ')) = 2
                    AND len(string_split(sides[2], '  -  ')) = 2 AS ok
          FROM accepted_split)
),
unaccepted AS (
    SELECT * FROM mismatch_records m
    WHERE NOT EXISTS (SELECT 1 FROM accepted_records a WHERE a.song_id = m.song_id)
),
blocked AS (SELECT DISTINCT song_id FROM unaccepted WHERE song_id IS NOT NULL),
play_checked AS (
    SELECT user_id, song_id, plays,
           CASE WHEN NOT coalesce(regexp_full_match(user_id, '[0-9a-f]{40}'), false) THEN 'bad_user'
                WHEN NOT coalesce(regexp_full_match(song_id, 'SO[A-Z0-9]{16}'), false) THEN 'bad_song'
                WHEN NOT coalesce(plays >= 1, false) THEN 'bad_plays' END AS reason
    FROM play_counts
),
valid_pairs AS (
    SELECT user_id, song_id, max(plays) AS plays
    FROM play_checked WHERE reason IS NULL GROUP BY user_id, song_id
),
clean AS (
    SELECT * FROM valid_pairs v WHERE song_id NOT IN (SELECT song_id FROM blocked)
),
clean_genres AS (
    SELECT DISTINCT track_id, genre FROM track_genres g
    WHERE NOT EXISTS (SELECT 1 FROM unaccepted u WHERE u.track_id = g.track_id)
),
active AS (
    SELECT * FROM clean WHERE user_id IN (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 26)
),
pruned AS (
    SELECT * FROM active WHERE song_id IN (SELECT song_id FROM active GROUP BY song_id HAVING count(*) > 26)
),
split AS (
    SELECT user_id, song_id, plays,
           CASE WHEN ('0x' || substr(md5('42|split|' || user_id || '|' || song_id), 1, 8))::BIGINT / 4294967296.0::DOUBLE < 0.7
                THEN 'train' ELSE 'test' END AS split
    FROM pruned
),
cold AS (
    SELECT * FROM split s WHERE split = 'test'
      AND NOT EXISTS (SELECT 1 FROM split t WHERE t.split = 'train' AND t.user_id = s.user_id)
),
cold_ranked AS (
    SELECT user_id, song_id,
           row_number() OVER (PARTITION BY user_id ORDER BY
               ('0x' || substr(md5('42|repair|' || user_id || '|' || song_id), 1, 8))::BIGINT, song_id) AS pos,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM cold
),
repaired AS (
    SELECT s.user_id, s.song_id, s.plays,
           CASE WHEN c.pos IS NOT NULL AND c.pos < 0.7 * c.n THEN 'train' ELSE s.split END AS split
    FROM split s LEFT JOIN cold_ranked c ON c.user_id = s.user_id AND c.song_id = s.song_id
),
relevant AS (
    SELECT user_id, list_sort(list(song_id)) AS songs, count(*)::INTEGER AS n_songs
    FROM repaired WHERE split = 'test' GROUP BY user_id
),
song_scores AS (
    SELECT song_id, sum(plays)::BIGINT AS score FROM repaired WHERE split = 'train' GROUP BY song_id
),
popular AS (
    SELECT user_id, rank, song_id, score FROM (
        SELECT u.user_id, s.song_id, s.score,
               row_number() OVER (PARTITION BY u.user_id ORDER BY s.score DESC, s.song_id)::INTEGER AS rank
        FROM (SELECT DISTINCT user_id FROM repaired WHERE split = 'test') u CROSS JOIN song_scores s
        WHERE NOT EXISTS (SELECT 1 FROM repaired r WHERE r.split = 'train' AND r.user_id = u.user_id AND r.song_id = s.song_id)
    ) WHERE rank <= 10
),
aligned AS (
    SELECT p.user_id, p.recommended, r.songs AS relevant
    FROM (SELECT user_id, list(song_id ORDER BY rank) AS recommended FROM popular GROUP BY user_id) p
    JOIN relevant r ON r.user_id = p.user_id
)
