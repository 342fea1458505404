WITH RECURSIVE node AS MATERIALIZED (
    SELECT 'folders' AS table_name, id, parent_folder_id AS parent_id FROM folders
    UNION ALL
    SELECT 'setup_records', id, parent_id FROM setup_records
), rooted AS (
    SELECT table_name, id FROM node n ANTI JOIN node p ON p.table_name = n.table_name AND p.id = n.parent_id
    UNION ALL
    SELECT n.table_name, n.id FROM node n JOIN rooted p ON p.table_name = n.table_name AND p.id = n.parent_id
)
SELECT table_name, id FROM node EXCEPT FROM rooted
