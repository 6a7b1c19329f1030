WITH attrs AS (
    SELECT set_name,
           CASE lower(trim(substr(attr_line, strpos(attr_line, ',') + 1)))
                WHEN 'numeric' THEN 'double' WHEN 'real' THEN 'double' WHEN 'string' THEN 'string' END AS declared_type
    FROM feature_attributes
),
per_set AS (SELECT set_name, count(*)::INTEGER AS columns,
                   (count(*) FILTER (WHERE declared_type = 'double'))::INTEGER AS feature_columns
            FROM attrs GROUP BY set_name),
sizes AS (
    SELECT 'methods-of-moments' AS set_name, count(*) AS rows, count(DISTINCT replace(track_ref, '''', '')) AS distinct_tracks
    FROM mom_features
    UNION ALL
    SELECT 'timbre-summary', count(*), count(DISTINCT replace(track_ref, '''', '')) FROM timbre_features
)
SELECT p.set_name, p.columns, p.feature_columns, s.rows, s.distinct_tracks FROM per_set p LEFT JOIN sizes s USING (set_name)
