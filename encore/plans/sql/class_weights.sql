WITH {clean_interactions}, {labelled_features},
b AS (SELECT (count(*) FILTER (WHERE is_rap = 0))::DOUBLE / count(*) AS b FROM dup)
SELECT track_id, is_rap, features, copy, CASE WHEN is_rap = 1 THEN b ELSE 1 - b END AS weight FROM dup, b
