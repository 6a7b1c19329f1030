WITH {clean_interactions}
SELECT user_id, songs, n_songs FROM relevant
