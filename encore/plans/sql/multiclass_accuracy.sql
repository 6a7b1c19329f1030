WITH {clean_interactions}, {labelled_features}
SELECT count(*) AS rows, count(*) FILTER (WHERE predicted = genre) AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE predicted = genre))::DOUBLE / count(*) END AS accuracy
FROM scored
