WITH readers AS (
    SELECT id AS folder_id, unnest(list_distinct(read_group_ids)) AS group_id FROM folders
)
SELECT *, false AS added FROM readers
UNION ALL
SELECT *, true FROM (SELECT id, unnest(list_distinct(write_group_ids)) FROM folders EXCEPT FROM readers)
