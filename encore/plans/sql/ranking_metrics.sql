WITH {clean_interactions},
items AS (
    SELECT a.user_id, x.pos, x.song_id, list_contains(a.relevant, x.song_id) AS hit
    FROM aligned a, LATERAL (SELECT unnest(a.recommended) AS song_id, generate_subscripts(a.recommended, 1) AS pos) x
),
hits AS (
    SELECT user_id, pos, hit, sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY pos) AS hits_upto
    FROM items
),
per_item AS (
    SELECT user_id,
           sum(CASE WHEN hit AND pos <= 5 THEN 1 ELSE 0 END) / 5.0 AS p5,
           sum(CASE WHEN hit AND pos <= 10 THEN 1.0 / log2(pos + 1) ELSE 0 END) AS dcg,
           sum(CASE WHEN hit THEN hits_upto::DOUBLE / pos ELSE 0 END) AS ap_sum
    FROM hits GROUP BY user_id
),
per_user AS (
    SELECT a.user_id, coalesce(p.p5, 0) AS p5,
           coalesce(p.dcg, 0) / (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(len(a.relevant), 10) + 1) t(i)) AS ndcg,
           coalesce(p.ap_sum, 0) / len(a.relevant) AS ap
    FROM aligned a LEFT JOIN per_item p ON p.user_id = a.user_id
)
SELECT count(*) AS users, avg(p5)::DOUBLE AS precision_at_5, avg(ndcg)::DOUBLE AS ndcg_at_10,
       avg(ap)::DOUBLE AS mean_average_precision
FROM per_user
