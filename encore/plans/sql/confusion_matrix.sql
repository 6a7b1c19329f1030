WITH {clean_interactions}, {labelled_features},
grid AS (SELECT a::INTEGER AS label, b::INTEGER AS prediction FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b)),
c AS (SELECT label, prediction, count(*) AS n FROM scored GROUP BY label, prediction)
SELECT g.label, g.prediction, coalesce(c.n, 0)::BIGINT AS count
FROM grid g LEFT JOIN c ON c.label = g.label AND c.prediction = g.prediction
