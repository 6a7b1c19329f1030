WITH {clean_interactions}, {labelled_features}
SELECT genre, predicted, count(*) AS count FROM scored GROUP BY genre, predicted
