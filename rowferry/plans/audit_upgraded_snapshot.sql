-- What the audit must find after a sound upgrade, worked out from the source alone.
WITH RECURSIVE dropped AS (
    SELECT model, res_id AS id
    FROM external_ids
    ANTI JOIN (SELECT m.name AS module, unnest(m.records).name AS name FROM app_modules m) USING (module, name)
    WHERE noupdate IS NOT TRUE AND module IN (SELECT name FROM app_modules WHERE state = 'installed')
), candidate AS (
    SELECT * FROM setup_records SEMI JOIN dropped USING (model, id)
    WHERE model IN ('salary_rule', 'rule_category', 'input_type')
), held AS (
    SELECT unnest([salary_rule_id, category_id, input_type_id]) AS id FROM payslip_lines
    UNION ALL
    SELECT unnest([parent_id, category_id]) FROM setup_records ANTI JOIN candidate USING (id)
), survivor AS (
    SELECT id, parent_id, category_id FROM candidate SEMI JOIN held USING (id)
    UNION
    SELECT id, parent_id, category_id
    FROM candidate JOIN (SELECT unnest([parent_id, category_id]) AS id FROM survivor) USING (id)
), deleted AS (
    SELECT model, id, true AS is_deleted FROM candidate ANTI JOIN survivor USING (id)
), entry AS (
    SELECT e.model, e.res_id AS id
    FROM external_ids e
    LEFT JOIN app_modules a ON a.fate = 'renamed' AND a.name = e.module
    LEFT JOIN app_modules b ON b.fate = 'merged' AND b.name = coalesce(a.successor, e.module)
    LEFT JOIN app_modules c ON c.fate = 'removed' AND c.name = coalesce(b.successor, a.successor, e.module),
    LATERAL (SELECT coalesce(c.successor, b.successor, a.successor, e.module) AS present)
    QUALIFY row_number() OVER (PARTITION BY present, e.name ORDER BY present <> e.module, e.id) = 1
), certificate AS (
    SELECT res_id, db_datas FROM attachments WHERE res_model = 'edi_certificates' AND res_field = 'sign_cert'
    QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY id DESC) = 1
), record AS (
    SELECT DISTINCT *, true AS known
    FROM (
        SELECT model, id FROM setup_records
        UNION ALL SELECT 'partners', id FROM partners
        UNION ALL SELECT 'folders', id FROM folders
        UNION ALL SELECT 'doc_files', id FROM doc_files
        UNION ALL SELECT 'hr_contracts', id FROM hr_contracts
        UNION ALL SELECT '<account>', unnest(pension_accounts).id FROM partners
        UNION ALL SELECT '<made anew>', 0
    )
), reference(edge, model, id) AS (
    SELECT 'document.folder', '<made anew>', 0
    FROM (SELECT folder_id AS id FROM doc_files UNION ALL SELECT parent_folder_id FROM folders)
    SEMI JOIN folders USING (id)
    UNION ALL SELECT 'document.owner', 'partners', coalesce(owner_id, create_uid, 1) FROM doc_files
    UNION ALL SELECT 'document.owner', 'partners', 1 FROM folders
    UNION ALL SELECT 'document.certificate', '<made anew>', 0
    FROM doc_files JOIN certificate ON res_id = certificate_id
    WHERE regexp_matches(db_datas::VARCHAR, 'CERT:[0-9a-f]{16};')
    UNION ALL SELECT 'company.folder', 'folders', account_folder_id FROM companies
    UNION ALL SELECT 'line.contract', 'hr_contracts', contract_id FROM payslip_lines
    UNION ALL SELECT 'line.rule', 'salary_rule', salary_rule_id FROM payslip_lines
    UNION ALL SELECT 'line.pension', '<account>', pension_account_id FROM payslip_lines
    UNION ALL SELECT 'line.pension', '<made anew>', 0
    FROM payslip_lines WHERE pension_account_id IS NULL AND employee_id IS NOT NULL AND fund_id IS NOT NULL
    UNION ALL SELECT 'message.record', model, res_id FROM (SELECT DISTINCT id, model, res_id FROM messages)
    UNION ALL SELECT 'registry.record', model, id FROM entry ANTI JOIN deleted USING (model, id)
)
SELECT edge, count(*) AS checked, count(*) - count(known) AS inherited, count(is_deleted) AS broken,
    if(broken = 0, 'PASS', 'FAIL') AS result
FROM reference LEFT JOIN record USING (model, id) LEFT JOIN deleted USING (model, id)
WHERE model IS NOT NULL AND id IS NOT NULL
GROUP BY edge
