-- The first ten metadata rows by track id as display text.
SELECT coalesce(CASE WHEN length(track_id::VARCHAR) > 40 THEN substr(track_id::VARCHAR, 1, 37) || '...' ELSE track_id::VARCHAR END, 'NULL') AS track_id,
       coalesce(CASE WHEN length(song_id::VARCHAR) > 40 THEN substr(song_id::VARCHAR, 1, 37) || '...' ELSE song_id::VARCHAR END, 'NULL') AS song_id,
       coalesce(CASE WHEN length(artist_id::VARCHAR) > 40 THEN substr(artist_id::VARCHAR, 1, 37) || '...' ELSE artist_id::VARCHAR END, 'NULL') AS artist_id,
       coalesce(CASE WHEN length(artist_name::VARCHAR) > 40 THEN substr(artist_name::VARCHAR, 1, 37) || '...' ELSE artist_name::VARCHAR END, 'NULL') AS artist_name,
       coalesce(CASE WHEN length(title::VARCHAR) > 40 THEN substr(title::VARCHAR, 1, 37) || '...' ELSE title::VARCHAR END, 'NULL') AS title,
       coalesce(CASE WHEN length(release::VARCHAR) > 40 THEN substr(release::VARCHAR, 1, 37) || '...' ELSE release::VARCHAR END, 'NULL') AS release,
       coalesce(CASE WHEN length(year::VARCHAR) > 40 THEN substr(year::VARCHAR, 1, 37) || '...' ELSE year::VARCHAR END, 'NULL') AS year,
       coalesce(CASE WHEN length(duration::VARCHAR) > 40 THEN substr(duration::VARCHAR, 1, 37) || '...' ELSE duration::VARCHAR END, 'NULL') AS duration,
       coalesce(CASE WHEN length(tempo::VARCHAR) > 40 THEN substr(tempo::VARCHAR, 1, 37) || '...' ELSE tempo::VARCHAR END, 'NULL') AS tempo,
       coalesce(CASE WHEN length(loudness::VARCHAR) > 40 THEN substr(loudness::VARCHAR, 1, 37) || '...' ELSE loudness::VARCHAR END, 'NULL') AS loudness,
       coalesce(CASE WHEN length(song_hotness::VARCHAR) > 40 THEN substr(song_hotness::VARCHAR, 1, 37) || '...' ELSE song_hotness::VARCHAR END, 'NULL') AS song_hotness,
       coalesce(CASE WHEN length(artist_familiarity::VARCHAR) > 40 THEN substr(artist_familiarity::VARCHAR, 1, 37) || '...' ELSE artist_familiarity::VARCHAR END, 'NULL') AS artist_familiarity
FROM (SELECT * FROM song_metadata ORDER BY track_id LIMIT 10)
