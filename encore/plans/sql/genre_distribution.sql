WITH {clean_interactions}
SELECT genre, count(*) AS tracks, count(*) / sum(count(*)) OVER () AS share FROM clean_genres GROUP BY genre
