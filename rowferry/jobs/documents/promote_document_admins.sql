WITH named AS (
    SELECT (SELECT res_id FROM external_ids WHERE module = 'documents' AND name = 'group_manager') AS managers,
        (SELECT res_id FROM external_ids WHERE module = 'documents' AND name = 'group_system') AS admins,
        (SELECT res_id FROM external_ids WHERE module = 'base' AND name = 'default_user') AS template
)
SELECT id AS partner_id, admins AS group_id, NOT list_contains(group_ids, admins) AS added
FROM partners JOIN named ON admins IS NOT NULL
WHERE list_contains(group_ids, admins)
    OR (list_contains(group_ids, managers) AND share IS NOT TRUE AND id IS DISTINCT FROM template)
