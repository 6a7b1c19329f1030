-- One row of statistics per methods-of-moments feature.
SELECT 'mom_sd_1' AS feature, count(mom_sd_1) AS n, avg(mom_sd_1) AS mean, stddev_samp(mom_sd_1) AS stddev, min(mom_sd_1) AS min, max(mom_sd_1) AS max FROM mom_features
UNION ALL
SELECT 'mom_sd_2' AS feature, count(mom_sd_2) AS n, avg(mom_sd_2) AS mean, stddev_samp(mom_sd_2) AS stddev, min(mom_sd_2) AS min, max(mom_sd_2) AS max FROM mom_features
UNION ALL
SELECT 'mom_sd_3' AS feature, count(mom_sd_3) AS n, avg(mom_sd_3) AS mean, stddev_samp(mom_sd_3) AS stddev, min(mom_sd_3) AS min, max(mom_sd_3) AS max FROM mom_features
UNION ALL
SELECT 'mom_sd_4' AS feature, count(mom_sd_4) AS n, avg(mom_sd_4) AS mean, stddev_samp(mom_sd_4) AS stddev, min(mom_sd_4) AS min, max(mom_sd_4) AS max FROM mom_features
UNION ALL
SELECT 'mom_sd_5' AS feature, count(mom_sd_5) AS n, avg(mom_sd_5) AS mean, stddev_samp(mom_sd_5) AS stddev, min(mom_sd_5) AS min, max(mom_sd_5) AS max FROM mom_features
UNION ALL
SELECT 'mom_avg_1' AS feature, count(mom_avg_1) AS n, avg(mom_avg_1) AS mean, stddev_samp(mom_avg_1) AS stddev, min(mom_avg_1) AS min, max(mom_avg_1) AS max FROM mom_features
UNION ALL
SELECT 'mom_avg_2' AS feature, count(mom_avg_2) AS n, avg(mom_avg_2) AS mean, stddev_samp(mom_avg_2) AS stddev, min(mom_avg_2) AS min, max(mom_avg_2) AS max FROM mom_features
UNION ALL
SELECT 'mom_avg_3' AS feature, count(mom_avg_3) AS n, avg(mom_avg_3) AS mean, stddev_samp(mom_avg_3) AS stddev, min(mom_avg_3) AS min, max(mom_avg_3) AS max FROM mom_features
UNION ALL
SELECT 'mom_avg_4' AS feature, count(mom_avg_4) AS n, avg(mom_avg_4) AS mean, stddev_samp(mom_avg_4) AS stddev, min(mom_avg_4) AS min, max(mom_avg_4) AS max FROM mom_features
UNION ALL
SELECT 'mom_avg_5' AS feature, count(mom_avg_5) AS n, avg(mom_avg_5) AS mean, stddev_samp(mom_avg_5) AS stddev, min(mom_avg_5) AS min, max(mom_avg_5) AS max FROM mom_features
