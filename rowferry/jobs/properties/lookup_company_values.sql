WITH entry AS (
    SELECT * FROM property_values WHERE model = 'partners' AND field = 'credit_limit'
    QUALIFY row_number() OVER (PARTITION BY res_id, company_id ORDER BY id DESC) = 1
)
SELECT l.id, if(own.id IS NULL, common.value_float, own.value_float) AS credit_limit,
    CASE WHEN own.id IS NOT NULL THEN 'company' WHEN common.id IS NOT NULL THEN 'shared' ELSE 'absent' END AS found_in
FROM (SELECT *, if(company_id IS NULL, NULL, 'partners,' || employee_id) AS record FROM payslip_lines) l
LEFT JOIN entry own ON own.res_id = l.record AND own.company_id = l.company_id
LEFT JOIN entry common ON common.res_id = l.record AND common.company_id IS NULL
