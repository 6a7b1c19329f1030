SELECT DISTINCT CASE WHEN strpos(attr_line, ',') > 0 THEN substr(attr_line, strpos(attr_line, ',') + 1) END AS type_token
FROM feature_attributes
