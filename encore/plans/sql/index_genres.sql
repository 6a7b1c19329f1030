WITH {clean_interactions}, {labelled_features}
SELECT genre, count(*) AS rows, (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::INTEGER AS genre_index
FROM labelled GROUP BY genre
