WITH candidate AS (
    SELECT id AS property_id, company_id, res_id,
        try_cast(regexp_extract(value_reference, '^[^,]*,([0-9]{1,18})$', 1) AS BIGINT) AS project_id
    FROM property_values WHERE model = 'hr_contracts' AND field = 'project'
)
SELECT c.id, project_id, property_id
FROM hr_contracts c LEFT JOIN candidate p ON p.res_id = 'hr_contracts,' || c.id AND p.project_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY p.company_id NULLS LAST, property_id DESC) = 1
