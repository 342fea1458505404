WITH crosswalk AS (
    SELECT id AS old_id, (SELECT max(id) FROM doc_files) + row_number() OVER (ORDER BY id) AS document_id FROM folders
), referring AS (
    SELECT 'companies' AS table_name, id AS row_id, account_folder_id AS old_id FROM companies
    UNION SELECT 'external_ids', id, res_id FROM external_ids WHERE model = 'folders'
    UNION SELECT 'messages', id, res_id FROM messages WHERE model = 'folders'
)
SELECT table_name, row_id, old_id, document_id IS NOT NULL AS mapped,
    if(document_id IS NULL, 'folders', 'doc_files') AS new_model, coalesce(document_id, old_id) AS new_id
FROM referring LEFT JOIN crosswalk USING (old_id)
WHERE old_id IS NOT NULL
