SELECT r.id, r.uuid AS revision_uuid, r.parent_uuid AS legacy_parent_uuid, min(p.id) AS parent_id
FROM messages r
LEFT JOIN messages p
    ON p.kind = 'revision' AND p.model = r.model AND p.res_id = r.res_id AND p.uuid = nullif(r.parent_uuid, '')
WHERE r.kind = 'revision'
GROUP BY ALL
