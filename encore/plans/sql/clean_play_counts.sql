WITH {clean_interactions}
SELECT user_id, song_id, plays FROM clean
