WITH referring AS (
    SELECT 'external_ids' AS table_name, id, model, res_id FROM external_ids
    UNION SELECT 'messages', id, model, res_id FROM messages
    UNION SELECT 'attachments', id, res_model, res_id FROM attachments
), record AS (
    SELECT model, id FROM setup_records
    UNION SELECT 'partners', id FROM partners
    UNION SELECT 'folders', id FROM folders
    UNION SELECT 'doc_files', id FROM doc_files
    UNION SELECT 'hr_contracts', id FROM hr_contracts
)
SELECT table_name, x.model, count(*) AS checked, count(*) - count(r.id) AS orphans
FROM referring x LEFT JOIN record r ON r.model = x.model AND r.id = x.res_id
WHERE x.model IS NOT NULL
GROUP BY ALL
