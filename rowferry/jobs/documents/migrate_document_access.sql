WITH membership AS (
    SELECT id AS partner_id, unnest(group_ids) AS group_id FROM partners WHERE NOT share
), admin AS (
    SELECT partner_id
    FROM membership JOIN external_ids e ON e.module = 'documents' AND e.res_id = group_id
    WHERE e.name = 'group_system' OR (
        e.name = 'group_manager'
        AND partner_id IS DISTINCT FROM (SELECT res_id
            FROM external_ids WHERE module = 'base' AND name = 'default_user')
    )
), granted AS (
    SELECT DISTINCT folder_id, partner_id, role, own_only
    FROM (
        SELECT id AS folder_id, unnest(write_group_ids) AS group_id, 'edit' AS role, user_specific_write AS own_only
        FROM folders
        UNION ALL
        SELECT id, unnest(read_group_ids), 'view', user_specific FROM folders
    )
    JOIN membership USING (group_id)
    WHERE partner_id NOT IN (SELECT partner_id FROM admin)
)
SELECT 'folder' AS origin, folder_id AS origin_id, partner_id, min(role) AS role
FROM granted WHERE partner_id <> 1 GROUP BY ALL
UNION ALL
SELECT 'file', d.id, g.partner_id, min(role)
FROM granted g JOIN doc_files d USING (folder_id)
WHERE own_only IS NOT TRUE AND g.partner_id <> coalesce(d.owner_id, d.create_uid, 1)
GROUP BY ALL
