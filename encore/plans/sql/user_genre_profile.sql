WITH {clean_interactions},
song_genres AS (SELECT DISTINCT m.song_id, g.genre FROM song_metadata m JOIN clean_genres g ON g.track_id = m.track_id
                WHERE m.song_id IS NOT NULL),
by_genre AS (SELECT user_id, s.genre, count(*) AS songs, sum(plays)::BIGINT AS plays
             FROM clean c LEFT JOIN song_genres s ON s.song_id = c.song_id GROUP BY user_id, s.genre)
SELECT user_id, genre, songs, plays, plays / sum(plays) OVER (PARTITION BY user_id) AS share FROM by_genre
