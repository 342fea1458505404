WITH printed AS (
    SELECT l.id, p.tax_number AS number
    FROM payslip_lines l JOIN partners p ON p.id = l.employee_id JOIN companies c ON c.id = l.company_id
    WHERE l.tax_number IS NULL AND l.slip_state IN ('done', 'paid') AND c.country = 'LU'
)
SELECT id, coalesce(tax_number, number) AS tax_number, number IS NOT NULL AS filled
FROM payslip_lines LEFT JOIN printed USING (id)
