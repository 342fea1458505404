WITH RECURSIVE edge(parent, parent_id, table_name, id) AS (
    SELECT model, res_id, 'messages', id FROM messages WHERE model = 'doc_files'
    UNION ALL SELECT res_model, res_id, 'attachments', id FROM attachments WHERE res_model = 'doc_files'
    UNION ALL SELECT model, res_id, 'external_ids', id FROM external_ids WHERE model = 'doc_files'
    UNION ALL SELECT 'messages', last_reply_id, 'doc_files', id FROM doc_files
), root AS (
    SELECT 'messages' AS table_name, id FROM messages WHERE kind = 'post'
    UNION
    SELECT 'doc_files', id FROM doc_files
    WHERE id IN (SELECT res_id FROM messages WHERE kind = 'post' AND model = 'doc_files')
), deleted AS (
    FROM root
    UNION
    SELECT e.table_name, e.id FROM deleted d JOIN edge e ON e.parent = d.table_name AND e.parent_id = d.id
)
FROM deleted
