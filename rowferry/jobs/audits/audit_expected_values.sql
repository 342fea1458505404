WITH pair AS (
    SELECT l.*, c.id AS found, c.employee_id AS actual_employee, c.company_id AS actual_company, c.wage AS actual_wage
    FROM payslip_lines l LEFT JOIN hr_contracts c ON c.id = l.contract_id
    WHERE l.contract_id IS NOT NULL
)
SELECT id AS line_id, 'row' AS column_name, contract_id, NULL::BIGINT AS expected_id, NULL::BIGINT AS actual_id,
    NULL::DOUBLE AS expected_wage, NULL::DOUBLE AS actual_wage
FROM pair WHERE found IS NULL
UNION ALL
SELECT id, 'employee_id', contract_id, employee_id, actual_employee, NULL, NULL
FROM pair WHERE found IS NOT NULL AND employee_id IS DISTINCT FROM actual_employee
UNION ALL
SELECT id, 'company_id', contract_id, company_id, actual_company, NULL, NULL
FROM pair WHERE found IS NOT NULL AND company_id IS DISTINCT FROM actual_company
UNION ALL
SELECT id, 'wage', contract_id, NULL, NULL, wage, actual_wage
FROM pair WHERE found IS NOT NULL AND wage IS DISTINCT FROM actual_wage AND (abs(wage - actual_wage) < 0.01) IS NOT TRUE
