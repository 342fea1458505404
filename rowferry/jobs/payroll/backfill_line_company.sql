SELECT l.id, coalesce(l.company_id, c.company_id, 1) AS company_id,
    CASE WHEN l.company_id IS NOT NULL THEN 'own' WHEN c.company_id IS NOT NULL THEN 'contract' ELSE 'default' END
        AS filled_from
FROM payslip_lines l LEFT JOIN hr_contracts c ON c.id = l.contract_id
