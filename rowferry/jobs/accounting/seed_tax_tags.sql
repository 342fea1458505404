WITH existing AS (
    SELECT country, if(try(json_type(name)) = 'OBJECT', try(name ->> 'en_US'), name) AS name, min(id) AS existing_id
    FROM setup_records WHERE model = 'tax_tag' GROUP BY 1, 2
), needed AS (
    SELECT DISTINCT country, unnest(['+' || code, '-' || code]) AS name
    FROM setup_records WHERE model = 'report_line' AND country IS NOT NULL AND code IS NOT NULL
)
SELECT country, name, existing_id, existing_id IS NULL AS inserted,
    if(existing_id IS NULL, (SELECT max(id) FROM setup_records), NULL)
        + row_number() OVER (PARTITION BY existing_id ORDER BY country, name) AS new_id
FROM needed LEFT JOIN existing USING (country, name)
