SELECT rule, value, count(*) AS row_count
FROM (
    SELECT 'unique_message_id' AS rule, id::VARCHAR AS value FROM messages
    UNION ALL SELECT 'unique_input_code', code
        FROM setup_records WHERE model = 'input_type' AND active AND code IS NOT NULL
    UNION ALL SELECT 'required_owner', '' FROM doc_files WHERE owner_id IS NULL
    UNION ALL SELECT 'required_company', '' FROM payslip_lines WHERE company_id IS NULL
    UNION ALL SELECT 'allowed_type', type FROM doc_files WHERE type NOT IN ('binary', 'url', 'folder')
    UNION ALL SELECT 'allowed_state', state FROM hr_contracts
        WHERE state NOT IN ('draft', 'open', 'close', 'confirmed', 'done', 'canceled')
)
GROUP BY rule, value
HAVING count(*) > 1 OR NOT starts_with(rule, 'unique')
