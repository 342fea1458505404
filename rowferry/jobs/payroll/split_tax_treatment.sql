WITH ranked AS (
    SELECT c.*, t.code, t.id IS NOT NULL AND c.tax_option IS NOT NULL AS has_option,
        row_number() OVER (ORDER BY state IS DISTINCT FROM 'open', date_start DESC NULLS LAST, c.id) AS place
    FROM hr_contracts c LEFT JOIN setup_records t ON t.model = 'structure_type' AND t.id = c.structure_type_id
    WHERE employee_id IN (SELECT id FROM partners)
), best AS (
    SELECT employee_id,
        first(code ORDER BY place) FILTER (structure_type_id IS NOT NULL) AS category,
        first(code ORDER BY place) FILTER (has_option) AS kind,
        first(tax_option ORDER BY place) FILTER (has_option) AS chosen
    FROM ranked GROUP BY employee_id
)
SELECT employee_id, category,
    if(kind = 'A' AND chosen IN ('D', 'P'), chosen, NULL) AS option_actor,
    if(kind = 'V' AND chosen IN ('C', 'O'), chosen, NULL) AS option_voluntary,
    if(kind = 'S' AND chosen IN ('S', 'M', 'I'), chosen, NULL) AS option_seniors
FROM best
