WITH {clean_interactions}, {labelled_features}
SELECT track_id, genre, features, split FROM bsplit
