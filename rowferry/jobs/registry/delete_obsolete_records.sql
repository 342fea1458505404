WITH cell AS (
    SELECT unnest([salary_rule_id, category_id, input_type_id, deduction_type_id, analytic_account_id]) AS id
    FROM payslip_lines
    UNION ALL SELECT unnest([structure_type_id, job_code_id]) FROM hr_contracts
    UNION ALL SELECT unnest([nullif(parent_id, id), nullif(category_id, id)]) FROM setup_records
), named AS (
    SELECT o.module, o.name, e.id AS entry_id, e.res_id,
        if(r.id IS NULL, NULL, (SELECT count(*) FROM cell WHERE cell.id = r.id)) AS blockers
    FROM (SELECT m.name AS module, unnest(list_distinct(obsolete)) AS name FROM app_modules m) o
    LEFT JOIN external_ids e ON e.module = o.module AND e.name = o.name
    LEFT JOIN setup_records r ON r.model = e.model AND r.id = e.res_id
)
SELECT module, name, res_id,
    CASE WHEN entry_id IS NULL THEN 'unknown' WHEN blockers IS NULL THEN 'entry_only'
        WHEN blockers = 0 THEN 'deleted' ELSE 'blocked' END AS outcome,
    blockers
FROM named
