WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY state IS DISTINCT FROM 'open', date_start DESC NULLS LAST, id) AS place
    FROM hr_contracts WHERE employee_id IN (SELECT id FROM partners)
)
SELECT employee_id,
    if(first(r.withholding_variation ORDER BY place) FILTER (r.withholding_variation IS NOT NULL), 'salaries', 'none')
        AS withholding_variation,
    first(variation_amount ORDER BY place) FILTER (r.withholding_variation IS NOT NULL) AS variation_amount,
    first(employment_basis ORDER BY place) FILTER (employment_basis IS NOT NULL) AS employment_basis,
    first(voluntary_rate ORDER BY place) FILTER (voluntary_rate > 0 AND NOT isnan(voluntary_rate)) AS voluntary_rate
FROM ranked r GROUP BY employee_id
