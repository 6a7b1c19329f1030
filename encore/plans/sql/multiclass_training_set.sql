WITH {clean_interactions}, {labelled_features},
idx AS (SELECT genre, (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::INTEGER AS genre_index
        FROM labelled GROUP BY genre),
k AS (SELECT count(*) AS k FROM idx),
cdf AS (SELECT sum(exp(-9.0 + i * ln(9.0) - lgamma(i + 1))) OVER (ORDER BY i) AS c FROM range(0, 80) t(i)),
t AS (
    SELECT b.track_id, b.genre, b.features, i.genre_index, i.genre_index >= k.k - 4 AS rare,
           ('0x' || substr(md5('42|mdown|' || b.track_id), 1, 8))::BIGINT / 4294967296.0::DOUBLE AS u_down,
           ('0x' || substr(md5('42|over|' || b.track_id), 1, 8))::BIGINT / 4294967296.0::DOUBLE AS u_over
    FROM bsplit b JOIN idx i ON i.genre = b.genre, k
    WHERE b.split = 'train'
)
SELECT track_id, genre, features,
       (CASE WHEN rare THEN 1 + (SELECT count(*) FROM cdf WHERE cdf.c <= t.u_over) ELSE 1 END)::INTEGER AS copies
FROM t
WHERE (genre_index = 0 AND u_down < 0.1) OR (genre_index = 1 AND u_down < 0.5) OR genre_index > 1
