SELECT track_id, song_id, artist_id,
       regexp_replace(artist_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS artist_name,
       regexp_replace(title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS title,
       release, CASE WHEN year <> 0 THEN year END AS year,
       duration, tempo, loudness, song_hotness, artist_familiarity
FROM song_metadata
WHERE coalesce(regexp_full_match(track_id, 'TR[A-Z0-9]{16}'), false)
  AND coalesce(regexp_full_match(song_id, 'SO[A-Z0-9]{16}'), false)
  AND coalesce(regexp_full_match(artist_id, 'AR[A-Z0-9]{16}'), false)
  AND coalesce(duration > 0, false)
  AND coalesce(year = 0 OR year BETWEEN 1900 AND 2100, false)
