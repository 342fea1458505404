WITH folder AS (
    SELECT *, (SELECT max(id) FROM doc_files) + row_number() OVER (ORDER BY id) AS new_id,
        if(try(json_type(name)) = 'OBJECT', try(name::JSON::MAP(VARCHAR, VARCHAR)), NULL) AS names,
        if(list_count(write_group_ids) > 0 OR list_count(read_group_ids) > 0, 'none', 'edit') AS access
    FROM folders
)
-- Tokens are random, so this states every column but `token`.
SELECT 'file' AS origin, d.id AS origin_id, d.id, home.id AS old_parent_id, home.new_id AS folder_id, d.name,
    if(d.type = 'empty', 'binary', d.type) AS type, coalesce(d.owner_id, d.create_uid, 1) AS owner_id,
    home.company_id, coalesce(home.access, 'none') AS access_internal
FROM doc_files d LEFT JOIN folder home ON home.id = d.folder_id
UNION ALL
SELECT 'folder', f.id, f.new_id, parent.id, parent.new_id,
    coalesce(
        if(f.names IS NULL, f.name, f.names['en_US']),
        f.names[list_min([{size: length(lang), lang: lang} FOR lang IN map_keys(f.names)]).lang],
        'Unnamed Folder'
    ),
    'folder', 1, f.company_id, f.access
FROM folder f LEFT JOIN folder parent ON parent.id = f.parent_folder_id
