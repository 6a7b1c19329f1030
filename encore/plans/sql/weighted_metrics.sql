WITH {clean_interactions}, {labelled_features},
t AS (SELECT genre AS c, count(*) AS n_c, count(*) FILTER (WHERE predicted = genre) AS correct FROM scored GROUP BY genre),
p AS (SELECT predicted AS c, count(*) AS pred_c FROM scored GROUP BY predicted),
per AS (
    SELECT t.n_c, sum(t.n_c) OVER () AS n, sum(t.correct) OVER () AS all_correct,
           CASE WHEN coalesce(p.pred_c, 0) = 0 THEN 0.0 ELSE t.correct::DOUBLE / p.pred_c END AS prec,
           t.correct::DOUBLE / t.n_c AS rec,
           CASE WHEN sum(t.n_c) OVER () = t.n_c THEN 0.0
                ELSE (coalesce(p.pred_c, 0) - t.correct)::DOUBLE / (sum(t.n_c) OVER () - t.n_c) END AS fpr
    FROM t LEFT JOIN p ON p.c = t.c
)
SELECT first(all_correct::DOUBLE / n) AS accuracy,
       sum(n_c::DOUBLE / n * prec) AS weighted_precision,
       sum(n_c::DOUBLE / n * rec) AS weighted_recall,
       sum(n_c::DOUBLE / n * CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END) AS weighted_f1,
       sum(n_c::DOUBLE / n * CASE WHEN prec + rec = 0 THEN 0.0 ELSE 1.25 * prec * rec / (0.25 * prec + rec) END) AS weighted_f05,
       sum(n_c::DOUBLE / n * fpr) AS weighted_fpr
FROM per
