SELECT d.id, coalesce(c.id, d.contract_id) AS contract_id,
    CASE WHEN d.partner_id IS NULL THEN 'no_partner' WHEN c.id IS NULL THEN 'no_contract'
        WHEN c.id = d.contract_id THEN 'same' ELSE 'changed' END AS outcome
FROM doc_files d
LEFT JOIN (
    SELECT id, employee_id FROM hr_contracts
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY active DESC NULLS FIRST, id) = 1
) c ON c.employee_id = d.partner_id
