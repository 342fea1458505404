SELECT id, module, name, model, res_id
FROM external_ids
ANTI JOIN (SELECT m.name AS module, unnest(m.records).name AS name FROM app_modules m) USING (module, name)
WHERE noupdate IS NOT TRUE
    AND model NOT IN ('salary_rule', 'rule_category', 'input_type')
    AND module IN (SELECT name FROM app_modules WHERE installable)
