-- Pearson correlation of every pair of methods-of-moments features.
SELECT 'mom_sd_1' AS a, 'mom_sd_2' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_sd_2 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_sd_2), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_sd_3' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_sd_3 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_sd_3), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_sd_4' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_sd_4 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_sd_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_sd_5' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_sd_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_sd_5 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_sd_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_1' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_1 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_1 END) > 0 AND stddev_samp(CASE WHEN mom_sd_1 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_1, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_sd_3' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_sd_3 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_sd_3), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_sd_4' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_sd_4 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_sd_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_sd_5' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_sd_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_sd_5 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_sd_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_2' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_2 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_2 END) > 0 AND stddev_samp(CASE WHEN mom_sd_2 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_2, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_sd_4' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_sd_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_sd_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_sd_4 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_sd_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_sd_5' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_sd_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_sd_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_sd_5 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_sd_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_3' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_3 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_3 END) > 0 AND stddev_samp(CASE WHEN mom_sd_3 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_3, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_sd_5' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_sd_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_sd_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_sd_5 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_sd_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_4' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_4 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_4 END) > 0 AND stddev_samp(CASE WHEN mom_sd_4 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_4, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_1' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_1 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_1 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_1), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_sd_5' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_sd_5 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_sd_5 END) > 0 AND stddev_samp(CASE WHEN mom_sd_5 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_sd_5, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_1' AS a, 'mom_avg_2' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_2 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_avg_2 END) > 0 THEN greatest(least(corr(mom_avg_1, mom_avg_2), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_1' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_avg_1, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_1' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_avg_1, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_1' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_1 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_avg_1 END) > 0 AND stddev_samp(CASE WHEN mom_avg_1 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_avg_1, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_2' AS a, 'mom_avg_3' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_avg_3 END) > 0 THEN greatest(least(corr(mom_avg_2, mom_avg_3), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_2' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_avg_2, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_2' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_2 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_avg_2 END) > 0 AND stddev_samp(CASE WHEN mom_avg_2 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_avg_2, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_3' AS a, 'mom_avg_4' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND mom_avg_4 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND mom_avg_4 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_avg_4 END) > 0 THEN greatest(least(corr(mom_avg_3, mom_avg_4), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_3' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_3 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_avg_3 END) > 0 AND stddev_samp(CASE WHEN mom_avg_3 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_avg_3, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
UNION ALL
SELECT 'mom_avg_4' AS a, 'mom_avg_5' AS b, count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND mom_avg_5 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE mom_avg_4 IS NOT NULL AND mom_avg_5 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mom_avg_5 IS NOT NULL THEN mom_avg_4 END) > 0 AND stddev_samp(CASE WHEN mom_avg_4 IS NOT NULL THEN mom_avg_5 END) > 0 THEN greatest(least(corr(mom_avg_4, mom_avg_5), 1.0), -1.0) END::DOUBLE AS r FROM mom_features
