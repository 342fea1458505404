WITH assignment AS (
    SELECT l.id, e.res_id
    FROM payslip_lines l
    JOIN companies c ON c.id = l.company_id AND c.chart_template IN ('chart_a', 'chart_b')
    JOIN external_ids e ON e.name = c.id || '_deferred_' || right(c.chart_template, 1)
    WHERE coalesce(l.analytic_account_id, 0) = 0 AND e.module = 'ledger' AND e.model = 'analytic_account'
)
SELECT id, coalesce(res_id, analytic_account_id) AS analytic_account_id, res_id IS NOT NULL AS assigned
FROM payslip_lines LEFT JOIN assignment USING (id)
