SELECT count(*) AS rows, count(DISTINCT track_id) AS distinct_tracks, count(DISTINCT song_id) AS distinct_songs,
       (SELECT count(*) FROM (SELECT song_id FROM song_metadata WHERE song_id IS NOT NULL
                              GROUP BY song_id HAVING count(*) > 1)) AS shared_songs
FROM song_metadata
