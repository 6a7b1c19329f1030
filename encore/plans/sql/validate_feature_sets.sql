WITH attrs AS (
    SELECT set_name, position, trim(split_part(attr_line, ',', 1)) AS attr_name,
           CASE lower(trim(substr(attr_line, strpos(attr_line, ',') + 1)))
                WHEN 'numeric' THEN 'double' WHEN 'real' THEN 'double' WHEN 'string' THEN 'string' END AS declared_type
    FROM feature_attributes
),
cols AS (
    SELECT CASE table_name WHEN 'mom_features' THEN 'methods-of-moments' ELSE 'timbre-summary' END AS set_name,
           row_number() OVER (PARTITION BY table_name ORDER BY column_index)::INTEGER AS position,
           column_name AS table_column,
           CASE data_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS table_type
    FROM duckdb_columns() WHERE table_name IN ('mom_features', 'timbre_features')
)
SELECT a.set_name, a.position, a.attr_name, a.declared_type, c.table_column, c.table_type,
       coalesce(lower(a.attr_name) = lower(c.table_column) AND a.declared_type = c.table_type, false) AS matches
FROM attrs a LEFT JOIN cols c ON c.set_name = a.set_name AND c.position = a.position
