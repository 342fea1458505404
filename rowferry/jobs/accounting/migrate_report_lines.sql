WITH patch AS (
    SELECT line.id, min(p.code) AS new_code
    FROM (SELECT m.name AS module, unnest(patches, recursive := true) FROM app_modules m) p
    JOIN external_ids e USING (module, name)
    JOIN setup_records line ON line.model = e.model AND line.id = e.res_id
    WHERE p.code IS NOT NULL AND (p.expected IS NULL OR p.expected = line.code)
    GROUP BY line.id
), obsolete AS (
    SELECT res_id FROM external_ids e JOIN app_modules m ON m.name = e.module AND list_contains(m.obsolete, e.name)
    WHERE e.model = 'report_line'
)
SELECT id, coalesce(new_code, code) AS code, new_code IS NOT NULL AS patched,
    if(parent_id IN (FROM obsolete), NULL, parent_id) AS parent_id,
    regexp_replace(body, '^last_', 'previous_') AS date_filter
FROM setup_records LEFT JOIN patch USING (id)
WHERE model = 'report_line'
