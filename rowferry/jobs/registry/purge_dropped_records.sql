WITH RECURSIVE record(table_name, model, id) AS (
    SELECT 'setup_records', model, id FROM setup_records
    UNION ALL SELECT 'partners', 'partners', id FROM partners
    UNION ALL SELECT 'folders', 'folders', id FROM folders
    UNION ALL SELECT 'doc_files', 'doc_files', id FROM doc_files
    UNION ALL SELECT 'hr_contracts', 'hr_contracts', id FROM hr_contracts
), dropped AS (
    SELECT model, res_id AS id
    FROM external_ids e
    ANTI JOIN (SELECT name AS module, unnest(records).name AS shipped FROM app_modules) s
        ON s.module = e.module AND s.shipped = e.name
    WHERE noupdate IS NOT TRUE AND e.module IN (SELECT name FROM app_modules WHERE state = 'installed')
), candidate AS MATERIALIZED (
    SELECT table_name, id FROM record SEMI JOIN dropped USING (model, id)
), listed(table_name, id, parent, ids) AS (
    SELECT 'setup_records', id, 'setup_records', [parent_id, category_id] FROM setup_records
    UNION ALL SELECT 'setup_records', id, 'setup_records', link_ids FROM setup_records WHERE model = 'access_rule'
    UNION ALL SELECT 'partners', id, 'setup_records', [addenda_view_id, radius_unit_id] FROM partners
    UNION ALL SELECT 'folders', id, 'folders', [parent_folder_id] FROM folders
    UNION ALL SELECT 'doc_files', id, 'setup_records', [main_tag_id] FROM doc_files
    UNION ALL SELECT 'doc_files', id, 'partners', [owner_id, create_uid, partner_id] FROM doc_files
    UNION ALL SELECT 'doc_files', id, 'folders', [folder_id] FROM doc_files
    UNION ALL SELECT 'doc_files', id, 'hr_contracts', [contract_id] FROM doc_files
    UNION ALL SELECT 'hr_contracts', id, 'setup_records', [structure_type_id, job_code_id] FROM hr_contracts
    UNION ALL SELECT 'hr_contracts', id, 'partners', [employee_id] FROM hr_contracts
    UNION ALL SELECT 'payslip_lines', id, 'setup_records',
        [salary_rule_id, category_id, deduction_type_id, input_type_id, analytic_account_id, report_id]
        FROM payslip_lines
    UNION ALL SELECT 'payslip_lines', id, 'partners', [employee_id] FROM payslip_lines
    UNION ALL SELECT 'payslip_lines', id, 'hr_contracts', [contract_id] FROM payslip_lines
    UNION ALL SELECT 'companies', id, 'setup_records', [template_id] FROM companies
    UNION ALL SELECT 'companies', id, 'folders', [account_folder_id] FROM companies
    UNION ALL SELECT 'attachments', id, 'doc_files', [res_id] FROM attachments WHERE res_model = 'doc_files'
), edge AS MATERIALIZED (
    FROM (SELECT table_name, id, parent, unnest(ids) AS parent_id FROM listed) e
    SEMI JOIN candidate c ON c.table_name = e.parent AND c.id = e.parent_id
), path(table_name, id, distance) AS (
    SELECT parent, parent_id, 1::BIGINT FROM edge ANTI JOIN candidate USING (table_name, id)
    UNION
    -- No shortest path is longer than the number of candidates, which ends the walk around loops.
    SELECT parent, parent_id, distance + 1 FROM path JOIN edge USING (table_name, id)
    WHERE distance < (SELECT count(*) FROM candidate)
)
SELECT table_name, id, count(distance) > 0 AS kept, min(distance) AS distance
FROM candidate LEFT JOIN path USING (table_name, id)
GROUP BY table_name, id
