WITH RECURSIVE root AS (
    SELECT * FROM external_ids
    WHERE model = 'folders' AND module IN (SELECT name FROM app_modules WHERE fate = 'removed')
), folder AS (
    SELECT id FROM folders WHERE id IN (SELECT res_id FROM root)
    UNION
    SELECT child.id FROM folders child JOIN folder ON child.parent_folder_id = folder.id
), record AS (
    SELECT 'folders' AS model, id AS res_id FROM folder
    UNION ALL
    SELECT 'doc_files', id FROM doc_files WHERE folder_id IN (SELECT id FROM folder)
)
SELECT model AS table_name, res_id AS id FROM record
UNION SELECT 'messages', id FROM messages JOIN record USING (model, res_id)
UNION SELECT 'attachments', a.id FROM attachments a JOIN record r ON r.model = a.res_model AND r.res_id = a.res_id
UNION SELECT 'external_ids', id FROM external_ids JOIN record USING (model, res_id)
UNION SELECT 'external_ids', id FROM root
