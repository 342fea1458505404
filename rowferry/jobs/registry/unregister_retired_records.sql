SELECT id, module, name, model, res_id, noupdate
FROM external_ids e
WHERE model NOT IN ('facet', 'share_links', 'workflow_rules')
    AND NOT (model = 'tag' AND EXISTS (SELECT 1
        FROM app_modules m WHERE m.name = e.module AND list_contains(m.obsolete, e.name)))
