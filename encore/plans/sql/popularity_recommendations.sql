WITH {clean_interactions}
SELECT user_id, rank, song_id, score FROM popular
