WITH {clean_interactions},
w AS (SELECT song_id, well_formed,
             list_distinct(regexp_extract_all(lower(song_artist || ' ' || song_title), '[\p{L}\p{M}\p{Nd}]+')) AS a,
             list_distinct(regexp_extract_all(lower(track_artist || ' ' || track_title), '[\p{L}\p{M}\p{Nd}]+')) AS b
      FROM unaccepted WHERE song_id IS NOT NULL),
s AS (SELECT song_id, count(*) AS records,
             max(CASE WHEN well_formed AND len(a) + len(b) > 0 THEN len(list_intersect(a, b)) / len(list_distinct(a || b)) END) AS name_agreement
      FROM w GROUP BY song_id),
p AS (SELECT song_id, count(*) AS listeners, sum(plays)::BIGINT AS plays FROM valid_pairs GROUP BY song_id)
SELECT row_number() OVER (ORDER BY coalesce(plays, 0) DESC, song_id) AS rank, song_id, records, coalesce(listeners, 0) AS listeners,
       coalesce(plays, 0) AS plays, name_agreement
FROM s LEFT JOIN p USING (song_id)
