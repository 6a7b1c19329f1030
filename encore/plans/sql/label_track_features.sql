WITH {clean_interactions}, {labelled_features}
SELECT * FROM labelled
