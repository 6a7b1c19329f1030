WITH {clean_interactions},
t AS (SELECT DISTINCT song_id, track_id, title, artist_id, artist_name, nullif(year, 0) AS year FROM song_metadata WHERE song_id IS NOT NULL),
d AS (SELECT song_id, count(DISTINCT track_id) AS tracks, arg_min({'title': title, 'artist_id': artist_id, 'artist_name': artist_name, 'year': year}, track_id) AS f,
             bool_or(track_id IN (SELECT replace(track_ref, '''', '') FROM mom_features)) AS has_moments,
             bool_or(track_id IN (SELECT replace(track_ref, '''', '') FROM timbre_features)) AS has_timbre
      FROM t GROUP BY song_id),
g AS (SELECT song_id, list_sort(list(DISTINCT genre)) AS genres FROM t JOIN clean_genres USING (track_id) GROUP BY song_id),
p AS (SELECT song_id, count(*) AS listeners, sum(plays)::BIGINT AS plays FROM clean GROUP BY song_id)
SELECT song_id, coalesce(tracks, 0) AS tracks, f.title AS title, f.artist_id AS artist_id, f.artist_name AS artist_name, f.year AS year,
       coalesce(genres, []) AS genres, coalesce(has_moments, false) AS has_moments, coalesce(has_timbre, false) AS has_timbre,
       coalesce(listeners, 0) AS listeners, coalesce(plays, 0) AS plays, song_id IN (SELECT song_id FROM blocked) AS blocked
FROM d FULL JOIN p USING (song_id) LEFT JOIN g USING (song_id)
