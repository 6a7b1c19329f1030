-- Pearson correlation of every pair across both feature sets joined on track.
WITH mom AS (SELECT DISTINCT * FROM mom_features), tim AS (SELECT DISTINCT * FROM timbre_features),
both_sets AS (SELECT m.mom_sd_1, m.mom_sd_2, m.mom_sd_3, m.mom_sd_4, m.mom_sd_5, m.mom_avg_1, m.mom_avg_2, m.mom_avg_3, m.mom_avg_4, m.mom_avg_5, t.tim_mean_01, t.tim_mean_02, t.tim_mean_03, t.tim_mean_04, t.tim_mean_05, t.tim_mean_06, t.tim_mean_07, t.tim_mean_08, t.tim_var_01, t.tim_var_02, t.tim_var_03, t.tim_var_04, t.tim_var_05, t.tim_var_06, t.tim_var_07, t.tim_var_08 FROM mom m JOIN tim t ON t.track_ref = replace(m.track_ref, '''', ''))
SELECT 'mom_sd_1' AS a, 'mom_sd_2' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_sd_2 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_sd_2), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_sd_3' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_sd_3 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_sd_3), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_sd_4' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_sd_4 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_sd_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_sd_5' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_sd_5 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_sd_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_1' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_sd_1, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_sd_3' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_sd_3 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_sd_3), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_sd_4' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_sd_4 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_sd_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_sd_5' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_sd_5 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_sd_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_2' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_sd_2, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_sd_4' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_sd_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_sd_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_sd_4 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_sd_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_sd_5' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_sd_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_sd_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_sd_5 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_sd_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_3' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_sd_3, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_sd_5' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_sd_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_sd_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_sd_5 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_sd_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_4' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_sd_4, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_sd_5' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_sd_5, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_avg_1, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_avg_1, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_avg_1, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_avg_1, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_1' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_avg_1, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_avg_2, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_avg_2, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_avg_2, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_2' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_avg_2, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_avg_3, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_avg_3, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_3' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_avg_3, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_avg_4, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_4' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_avg_4, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_mean_01' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_mean_01 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_mean_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'mom_avg_5' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_5 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN mom_avg_5 END) > 0 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(mom_avg_5, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_mean_02' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_mean_02 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_mean_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_01' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_01 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_mean_01 END) > 0 AND stddev_samp(CASE WHEN tim_mean_01 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_mean_01, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_mean_03' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_mean_03 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_mean_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_02' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_02 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_mean_02 END) > 0 AND stddev_samp(CASE WHEN tim_mean_02 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_mean_02, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_mean_04' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_mean_04 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_mean_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_03' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_03 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_mean_03 END) > 0 AND stddev_samp(CASE WHEN tim_mean_03 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_mean_03, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_mean_05' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_mean_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_mean_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_mean_05 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_mean_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_04' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_04 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_mean_04 END) > 0 AND stddev_samp(CASE WHEN tim_mean_04 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_mean_04, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_mean_06' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_mean_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_mean_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_mean_06 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_mean_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_05' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_05 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_mean_05 END) > 0 AND stddev_samp(CASE WHEN tim_mean_05 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_mean_05, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_mean_07' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_mean_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_mean_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_mean_07 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_mean_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_06' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_06 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_mean_06 END) > 0 AND stddev_samp(CASE WHEN tim_mean_06 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_mean_06, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_07' AS a, 'tim_mean_08' AS b, count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_mean_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_mean_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_mean_07 END) > 0 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_mean_08 END) > 0 THEN greatest(least(corr(tim_mean_07, tim_mean_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_07' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_mean_07 END) > 0 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(tim_mean_07, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_07' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_mean_07 END) > 0 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(tim_mean_07, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_07' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_mean_07 END) > 0 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_mean_07, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_07' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_mean_07 END) > 0 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_mean_07, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_07' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_mean_07 END) > 0 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_mean_07, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_07' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_mean_07 END) > 0 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_mean_07, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_07' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_mean_07 END) > 0 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_mean_07, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_07' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_07 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_mean_07 END) > 0 AND stddev_samp(CASE WHEN tim_mean_07 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_mean_07, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_08' AS a, 'tim_var_01' AS b, count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_01 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_01 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_mean_08 END) > 0 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_var_01 END) > 0 THEN greatest(least(corr(tim_mean_08, tim_var_01), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_08' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_mean_08 END) > 0 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(tim_mean_08, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_08' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_mean_08 END) > 0 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_mean_08, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_08' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_mean_08 END) > 0 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_mean_08, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_08' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_mean_08 END) > 0 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_mean_08, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_08' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_mean_08 END) > 0 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_mean_08, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_08' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_mean_08 END) > 0 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_mean_08, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_mean_08' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_mean_08 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_mean_08 END) > 0 AND stddev_samp(CASE WHEN tim_mean_08 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_mean_08, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_01' AS a, 'tim_var_02' AS b, count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_02 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_02 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_var_01 END) > 0 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_var_02 END) > 0 THEN greatest(least(corr(tim_var_01, tim_var_02), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_01' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_var_01 END) > 0 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_var_01, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_01' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_var_01 END) > 0 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_var_01, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_01' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_var_01 END) > 0 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_var_01, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_01' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_var_01 END) > 0 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_var_01, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_01' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_var_01 END) > 0 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_var_01, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_01' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_01 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_var_01 END) > 0 AND stddev_samp(CASE WHEN tim_var_01 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_var_01, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_02' AS a, 'tim_var_03' AS b, count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_03 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_03 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_var_02 END) > 0 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_var_03 END) > 0 THEN greatest(least(corr(tim_var_02, tim_var_03), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_02' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_var_02 END) > 0 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_var_02, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_02' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_var_02 END) > 0 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_var_02, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_02' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_var_02 END) > 0 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_var_02, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_02' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_var_02 END) > 0 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_var_02, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_02' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_02 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_var_02 END) > 0 AND stddev_samp(CASE WHEN tim_var_02 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_var_02, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_03' AS a, 'tim_var_04' AS b, count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_04 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_04 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_var_03 END) > 0 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_var_04 END) > 0 THEN greatest(least(corr(tim_var_03, tim_var_04), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_03' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_var_03 END) > 0 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_var_03, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_03' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_var_03 END) > 0 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_var_03, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_03' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_var_03 END) > 0 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_var_03, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_03' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_03 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_var_03 END) > 0 AND stddev_samp(CASE WHEN tim_var_03 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_var_03, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_04' AS a, 'tim_var_05' AS b, count(*) FILTER (WHERE tim_var_04 IS NOT NULL AND tim_var_05 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_04 IS NOT NULL AND tim_var_05 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_var_04 END) > 0 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_var_05 END) > 0 THEN greatest(least(corr(tim_var_04, tim_var_05), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_04' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_var_04 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_04 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_var_04 END) > 0 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_var_04, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_04' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_var_04 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_04 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_var_04 END) > 0 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_var_04, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_04' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_var_04 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_04 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_var_04 END) > 0 AND stddev_samp(CASE WHEN tim_var_04 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_var_04, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_05' AS a, 'tim_var_06' AS b, count(*) FILTER (WHERE tim_var_05 IS NOT NULL AND tim_var_06 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_05 IS NOT NULL AND tim_var_06 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_var_05 END) > 0 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_var_06 END) > 0 THEN greatest(least(corr(tim_var_05, tim_var_06), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_05' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_var_05 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_05 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_var_05 END) > 0 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_var_05, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_05' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_var_05 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_05 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_var_05 END) > 0 AND stddev_samp(CASE WHEN tim_var_05 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_var_05, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_06' AS a, 'tim_var_07' AS b, count(*) FILTER (WHERE tim_var_06 IS NOT NULL AND tim_var_07 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_06 IS NOT NULL AND tim_var_07 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_var_06 END) > 0 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_var_07 END) > 0 THEN greatest(least(corr(tim_var_06, tim_var_07), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_06' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_var_06 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_06 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_var_06 END) > 0 AND stddev_samp(CASE WHEN tim_var_06 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_var_06, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
UNION ALL
SELECT 'tim_var_07' AS a, 'tim_var_08' AS b, count(*) FILTER (WHERE tim_var_07 IS NOT NULL AND tim_var_08 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE tim_var_07 IS NOT NULL AND tim_var_08 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN tim_var_08 IS NOT NULL THEN tim_var_07 END) > 0 AND stddev_samp(CASE WHEN tim_var_07 IS NOT NULL THEN tim_var_08 END) > 0 THEN greatest(least(corr(tim_var_07, tim_var_08), 1.0), -1.0) END::DOUBLE AS r FROM both_sets
