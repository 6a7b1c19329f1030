WITH {clean_interactions},
song_artists AS (SELECT DISTINCT song_id, artist_id FROM song_metadata
                 WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)
SELECT artist_id, sum(plays)::BIGINT AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT c.song_id) AS songs
FROM clean c JOIN song_artists s ON s.song_id = c.song_id GROUP BY artist_id
