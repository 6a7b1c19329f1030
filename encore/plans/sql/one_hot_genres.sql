WITH {clean_interactions}, {labelled_features},
idx AS (SELECT genre, (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::INTEGER AS genre_index
        FROM labelled GROUP BY genre),
k AS (SELECT count(*) AS k FROM idx)
SELECT genre, genre_index,
       list_transform(range(k - 1), lambda i: CASE WHEN i = genre_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS one_hot
FROM idx, k
