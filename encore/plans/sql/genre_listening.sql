WITH {clean_interactions},
song_genres AS (SELECT DISTINCT m.song_id, g.genre FROM song_metadata m JOIN clean_genres g ON g.track_id = m.track_id
                WHERE m.song_id IS NOT NULL)
SELECT s.genre, sum(plays)::BIGINT AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT c.song_id) AS songs
FROM clean c LEFT JOIN song_genres s ON s.song_id = c.song_id GROUP BY s.genre
