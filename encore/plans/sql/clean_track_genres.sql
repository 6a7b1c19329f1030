WITH {clean_interactions}
SELECT track_id, genre FROM clean_genres
