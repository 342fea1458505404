WITH record AS (
    SELECT model, id FROM setup_records
    UNION SELECT 'partners', id FROM partners
    UNION SELECT 'hr_contracts', id FROM hr_contracts
), parsed AS (
    SELECT *, regexp_extract(res_id, '(?s),(.*)', 1) AS own_id, regexp_extract(value_reference, '(?s),(.*)', 1)
        AS other_id
    FROM property_values
), sound AS (
    SELECT * FROM parsed
    QUALIFY bool_and(
        regexp_full_match(coalesce(own_id, ''), '[0-9]{0,18}')
            AND regexp_full_match(coalesce(other_id, ''), '[0-9]{0,18}')
    ) OVER (PARTITION BY model, field)
), winner AS (
    SELECT p.*, own.id AS record_id, other.id AS referenced_id
    FROM sound p
    JOIN record own ON own.model = p.model AND own.id = try_cast(own_id AS BIGINT)
    LEFT JOIN record other ON other.model = p.relation AND other.id = try_cast(other_id AS BIGINT)
    WHERE split_part(res_id, ',', 1) = p.model
    QUALIFY row_number() OVER (PARTITION BY p.model, field, own.id, company_id ORDER BY p.id DESC) = 1
), spread AS (
    SELECT *
    FROM (SELECT *, unnest(if(company_id IS NULL, (SELECT list(id) FROM companies), [company_id])) AS tenant
        FROM winner)
    QUALIFY row_number() OVER (PARTITION BY model, field, record_id, tenant ORDER BY company_id NULLS LAST) = 1
)
SELECT model, field, record_id, tenant AS company_id,
    if(type = 'boolean', value_integer <> 0, NULL) AS bool_value,
    CASE type WHEN 'integer' THEN value_integer WHEN 'many2one' THEN referenced_id END AS long_value,
    if(type IN ('float', 'monetary'), value_float, NULL) AS double_value,
    if(type = 'date', value_datetime::DATE, NULL) AS date_value,
    if(type = 'datetime', value_datetime, NULL) AS time_value,
    if(type IN ('boolean', 'integer', 'many2one', 'float', 'monetary', 'date', 'datetime'), NULL, value_text)
        AS text_value
FROM spread
