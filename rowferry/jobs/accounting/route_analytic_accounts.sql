SELECT l.id, l.analytic_account_id AS legacy_account_id,
    if(p.code = 'project', a.id, NULL) AS project_account_id,
    if(p.code = 'department', a.id, NULL) AS department_account_id,
    if(p.code = 'site', a.id, NULL) AS site_account_id,
    CASE WHEN l.analytic_account_id IS NULL THEN 'none' WHEN p.id IS NULL THEN 'unknown'
        WHEN p.code IN ('project', 'department', 'site') THEN 'routed' ELSE 'no_column' END AS outcome
FROM payslip_lines l
LEFT JOIN setup_records a ON a.model = 'analytic_account' AND a.id = l.analytic_account_id
LEFT JOIN setup_records p ON p.model = 'analytic_plan' AND p.id = a.category_id
