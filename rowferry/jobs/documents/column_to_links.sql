WITH link AS (
    SELECT id AS file_id, unnest(list_distinct(tag_ids)) AS tag_id FROM doc_files
), main AS (
    SELECT id AS file_id, main_tag_id AS tag_id FROM doc_files WHERE main_tag_id IS NOT NULL
)
SELECT unnest(['merge', 'if_none']) AS mode, file_id, tag_id, false AS added FROM link
UNION ALL SELECT 'merge', file_id, tag_id, true FROM main ANTI JOIN link USING (file_id, tag_id)
UNION ALL SELECT 'if_none', file_id, tag_id, true FROM main ANTI JOIN link USING (file_id)
