WITH record AS (
    SELECT model, id FROM setup_records UNION SELECT 'partners', id FROM partners
)
SELECT p.model, field, company_id, p.id AS property_id,
    if(type = 'boolean', value_integer <> 0, NULL) AS bool_value,
    CASE type WHEN 'integer' THEN value_integer WHEN 'many2one' THEN r.id END AS long_value,
    if(type IN ('float', 'monetary'), value_float, NULL) AS double_value,
    if(type = 'date', value_datetime::DATE, NULL) AS date_value,
    if(type = 'datetime', value_datetime, NULL) AS time_value,
    if(type IN ('boolean', 'integer', 'many2one', 'float', 'monetary', 'date', 'datetime'), NULL, value_text)
        AS text_value
FROM property_values p
LEFT JOIN record r
    ON r.model = p.relation AND r.id = try_cast(regexp_extract(value_reference, '^[^,]*,([0-9]{1,18})$', 1) AS BIGINT)
WHERE res_id IS NULL
    AND (company_id IS NULL OR company_id IN (SELECT id FROM companies))
    AND (type <> 'selection' OR coalesce(value_text, 'good') IN ('good', 'normal', 'bad'))
QUALIFY row_number() OVER (PARTITION BY p.model, field, company_id ORDER BY p.id DESC) = 1
