WITH listed AS (
    SELECT DISTINCT r.model, r.id
    FROM setup_records r
    JOIN external_ids e ON e.model = r.model AND e.res_id = r.id
    JOIN app_modules m ON m.name = e.module AND list_contains(m.obsolete, e.name)
), replacement AS (
    SELECT res_id FROM external_ids WHERE module = 'payroll' AND name = 'type_regular'
)
SELECT 'hr_contracts' AS model, id, 'repointed' AS action, (FROM replacement) AS new_type_id
FROM hr_contracts WHERE structure_type_id IN (SELECT id FROM listed WHERE model = 'structure_type')
UNION ALL
SELECT model, id, 'archived', (FROM replacement) FROM listed WHERE model = 'pay_structure'
UNION ALL
SELECT model, id, 'archived', NULL FROM setup_records
WHERE model = 'salary_rule' AND (
    parent_id IN (SELECT id FROM listed WHERE model = 'pay_structure')
    OR (id IN (SELECT id FROM listed) AND (NOT active OR id IN (SELECT salary_rule_id FROM payslip_lines)))
)
UNION ALL
SELECT model, id, 'pinned', NULL FROM listed
WHERE model = 'rule_category' AND id IN (SELECT category_id FROM setup_records WHERE model = 'salary_rule')
