mom_distinct AS (SELECT DISTINCT * FROM mom_features),
labelled AS (
    SELECT replace(m.track_ref, '''', '') AS track_id,
           m.mom_sd_1, m.mom_sd_2, m.mom_sd_3, m.mom_sd_4, m.mom_sd_5,
           m.mom_avg_1, m.mom_avg_2, m.mom_avg_3, m.mom_avg_4, m.mom_avg_5,
           g.genre, CASE WHEN contains(g.genre, 'Rap') THEN 1 ELSE 0 END AS is_rap
    FROM mom_distinct m JOIN clean_genres g ON g.track_id = replace(m.track_ref, '''', '')
),
scored AS (
    SELECT genre, is_rap AS label, floor(20 * ln(mom_sd_2))::DOUBLE AS score,
           CASE WHEN floor(20 * ln(mom_sd_2)) >= 50 THEN 1 ELSE 0 END AS prediction,
           CASE WHEN floor(20 * ln(mom_sd_2)) >= 50 THEN 'Rap' ELSE 'Pop_Rock' END AS predicted
    FROM labelled WHERE mom_sd_2 > 0
),
normalized AS (
    SELECT track_id, genre, is_rap,
           CASE WHEN norm = 0 THEN raw ELSE list_transform(raw, lambda x: x / norm) END AS features
    FROM (
        SELECT *, abs(mom_sd_1) + abs(mom_sd_2) + abs(mom_sd_3) + abs(mom_sd_4) + abs(mom_sd_5)
                  + abs(mom_avg_1) + abs(mom_avg_2) + abs(mom_avg_3) + abs(mom_avg_4) + abs(mom_avg_5) AS norm,
               [mom_sd_1, mom_sd_2, mom_sd_3, mom_sd_4, mom_sd_5, mom_avg_1, mom_avg_2, mom_avg_3, mom_avg_4, mom_avg_5] AS raw
        FROM labelled
        WHERE mom_sd_1 IS NOT NULL AND mom_sd_2 IS NOT NULL AND mom_sd_3 IS NOT NULL AND mom_sd_4 IS NOT NULL
          AND mom_sd_5 IS NOT NULL AND mom_avg_1 IS NOT NULL AND mom_avg_2 IS NOT NULL AND mom_avg_3 IS NOT NULL
          AND mom_avg_4 IS NOT NULL AND mom_avg_5 IS NOT NULL
    )
),
strat AS (
    SELECT track_id, genre, is_rap, features,
           CASE WHEN row_number() OVER (PARTITION BY genre ORDER BY ('0x' || substr(md5('42|strat|' || track_id), 1, 8))::BIGINT,
                                        track_id, features) < 0.8 * count(*) OVER (PARTITION BY genre)
                THEN 'train' ELSE 'test' END AS split
    FROM normalized
),
down AS (
    SELECT track_id, genre, is_rap, features FROM strat
    WHERE split = 'train'
      AND (is_rap = 1 OR ('0x' || substr(md5('42|down|' || track_id), 1, 8))::BIGINT / 4294967296.0::DOUBLE < 0.5)
),
dup AS (
    SELECT track_id, genre, is_rap, features, unnest(range(1, CASE WHEN is_rap = 1 THEN 3 ELSE 2 END))::INTEGER AS copy
    FROM down
),
bsplit AS (
    SELECT track_id, genre,
           [mom_sd_1, mom_sd_2, mom_sd_3, mom_sd_4, mom_sd_5, mom_avg_1, mom_avg_2, mom_avg_3, mom_avg_4, mom_avg_5] AS features,
           CASE WHEN ('0x' || substr(md5('42|bsplit|' || track_id), 1, 8))::BIGINT / 4294967296.0::DOUBLE < 0.7
                THEN 'train' ELSE 'test' END AS split
    FROM labelled
    WHERE mom_sd_1 IS NOT NULL AND mom_sd_2 IS NOT NULL AND mom_sd_3 IS NOT NULL AND mom_sd_4 IS NOT NULL
      AND mom_sd_5 IS NOT NULL AND mom_avg_1 IS NOT NULL AND mom_avg_2 IS NOT NULL AND mom_avg_3 IS NOT NULL
      AND mom_avg_4 IS NOT NULL AND mom_avg_5 IS NOT NULL
)
