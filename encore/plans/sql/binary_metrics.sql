WITH {clean_interactions}, {labelled_features},
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM scored GROUP BY score),
w AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g),
a AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END::DOUBLE AS auroc
      FROM w),
c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE label = 1) AS actual_pos, count(*) FILTER (WHERE label <> 1) AS actual_neg,
           count(*) FILTER (WHERE prediction = 1) AS pred_pos, count(*) FILTER (WHERE prediction <> 1) AS pred_neg,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn, count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn
    FROM scored
),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
                CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall FROM c)
SELECT total, actual_pos, actual_neg, pred_pos, pred_neg, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN total > 0 THEN (tp + tn)::DOUBLE / total END AS accuracy, a.auroc
FROM r, a
