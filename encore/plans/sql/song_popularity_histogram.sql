WITH {clean_interactions},
v AS (SELECT sum(plays)::DOUBLE AS x FROM clean GROUP BY song_id),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
p AS (SELECT lo, (hi - lo) / 60 AS w FROM r),
c AS (SELECT least(floor((x - lo) / w) + 1, 60)::INTEGER AS bin, count(*) AS n FROM v, p GROUP BY 1)
SELECT b.bin::INTEGER AS bin, lo + (b.bin - 1) * w AS lower, lo + b.bin * w AS upper, coalesce(c.n, 0)::BIGINT AS songs
FROM (SELECT range AS bin FROM range(1, 61)) b CROSS JOIN p LEFT JOIN c ON c.bin = b.bin
