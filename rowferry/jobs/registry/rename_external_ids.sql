WITH wish AS (
    SELECT module, r.old_name AS name, r.new_module, r.new_name
    FROM (SELECT name AS module, unnest(renames) AS r, generate_subscripts(renames, 1) AS place FROM app_modules)
    WHERE r.new_module IS NOT NULL AND r.new_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY module, r.old_name ORDER BY place) = 1
), judged AS (
    SELECT *,
        CASE WHEN new_name IS NULL OR (new_module = module AND new_name = name) THEN 'kept'
            WHEN EXISTS (SELECT 1 FROM external_ids x WHERE x.module = new_module AND x.name = new_name) THEN 'dropped'
            WHEN id > min(id) OVER (PARTITION BY new_module, new_name) THEN 'dropped'
            ELSE 'renamed' END AS outcome
    FROM external_ids LEFT JOIN wish USING (module, name)
)
SELECT id, if(outcome = 'renamed', new_module, module) AS module, if(outcome = 'renamed', new_name, name) AS name,
    model, res_id, outcome
FROM judged
