WITH message AS (
    SELECT DISTINCT id, author_id, attachment_ids FROM messages
), edge AS (
    SELECT 'folders.parent_folder_id' AS edge, 'folders' AS model, list(parent_folder_id) AS ids FROM folders
    UNION ALL SELECT 'doc_files.folder_id', 'folders', list(folder_id) FROM doc_files
    UNION ALL SELECT 'doc_files.owner_id', 'partners', list(owner_id) FROM doc_files
    UNION ALL SELECT 'doc_files.tag_ids', 'tag', flatten(list(list_distinct(tag_ids))) FROM doc_files
    UNION ALL SELECT 'hr_contracts.employee_id', 'partners', list(employee_id) FROM hr_contracts
    UNION ALL SELECT 'payslip_lines.contract_id', 'hr_contracts', list(contract_id) FROM payslip_lines
    UNION ALL SELECT 'payslip_lines.salary_rule_id', 'salary_rule', list(salary_rule_id) FROM payslip_lines
    UNION ALL SELECT 'messages.author_id', 'partners', list(author_id) FROM message
    UNION ALL SELECT 'messages.attachment_ids', 'attachments', flatten(list(list_distinct(attachment_ids))) FROM message
), record AS (
    SELECT model, id FROM setup_records
    UNION SELECT 'folders', id FROM folders
    UNION SELECT 'partners', id FROM partners
    UNION SELECT 'hr_contracts', id FROM hr_contracts
    UNION SELECT 'attachments', id FROM attachments
)
SELECT edge, count(e.id) AS checked, count(e.id) FILTER (r.id IS NULL) AS orphans,
    count(DISTINCT e.id) FILTER (r.id IS NULL) AS missing_ids
FROM (SELECT edge, model, unnest(list_append(ids, NULL)) AS id FROM edge) e
LEFT JOIN record r ON r.model = e.model AND r.id = e.id
GROUP BY edge
