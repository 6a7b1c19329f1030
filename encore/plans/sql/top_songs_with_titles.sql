WITH {clean_interactions},
songs AS (SELECT song_id, sum(plays)::BIGINT AS play_count, count(*) AS listeners FROM clean GROUP BY song_id),
top AS (SELECT (row_number() OVER (ORDER BY play_count DESC, song_id))::INTEGER AS rank, *
        FROM songs ORDER BY play_count DESC, song_id LIMIT 10),
first_track AS (
    SELECT song_id, title, artist_name FROM (
        SELECT song_id, title, artist_name, row_number() OVER (PARTITION BY song_id ORDER BY track_id) AS r
        FROM song_metadata WHERE song_id IS NOT NULL) WHERE r = 1
)
SELECT t.rank, t.song_id, t.play_count, t.listeners, f.title, f.artist_name
FROM top t LEFT JOIN first_track f ON f.song_id = t.song_id
