WITH {clean_interactions}, {labelled_features},
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE is_rap = 1) AS positives,
             count(*) FILTER (WHERE is_rap <> 1) AS negatives FROM labelled)
SELECT total, positives, negatives,
       CASE WHEN total > 0 THEN 100.0::DOUBLE * positives / total END AS positive_pct,
       CASE WHEN total > 0 THEN negatives::DOUBLE / total END AS negative_share
FROM c
