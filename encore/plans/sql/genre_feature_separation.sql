WITH {clean_interactions}, {labelled_features},
names AS (SELECT unnest(['mom_sd_1', 'mom_sd_2', 'mom_sd_3', 'mom_sd_4', 'mom_sd_5', 'mom_avg_1', 'mom_avg_2', 'mom_avg_3', 'mom_avg_4', 'mom_avg_5']) AS feature,
                 unnest(range(1, 11)) AS place),
v AS (SELECT genre, feature, features[place] AS value FROM normalized, names),
g AS (SELECT DISTINCT genre, feature FROM v),
m AS (SELECT g.genre, g.feature, count(*) FILTER (v.genre = g.genre) AS n, avg(value) FILTER (v.genre = g.genre) AS mean,
             stddev_samp(value) FILTER (v.genre = g.genre) AS stddev, count(*) FILTER (v.genre <> g.genre) AS other_n,
             avg(value) FILTER (v.genre <> g.genre) AS other_mean, stddev_samp(value) FILTER (v.genre <> g.genre) AS other_stddev
      FROM g JOIN v ON v.feature = g.feature GROUP BY ALL)
SELECT *, (mean - other_mean) / nullif(sqrt((stddev * stddev + other_stddev * other_stddev) / 2), 0) AS separation FROM m
