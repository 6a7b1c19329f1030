WITH {clean_interactions}, {labelled_features}
SELECT track_id, genre, is_rap, features FROM down
