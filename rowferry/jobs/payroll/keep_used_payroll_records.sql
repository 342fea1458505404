WITH RECURSIVE dropped AS (
    SELECT model, res_id AS id
    FROM external_ids
    ANTI JOIN (SELECT m.name AS module, unnest(m.records).name AS name FROM app_modules m) USING (module, name)
    WHERE noupdate IS NOT TRUE AND module IN (SELECT name FROM app_modules WHERE state = 'installed')
), candidate AS (
    SELECT * FROM setup_records SEMI JOIN dropped USING (model, id)
    WHERE model IN ('salary_rule', 'rule_category', 'input_type')
), held AS (
    SELECT unnest([salary_rule_id, category_id, input_type_id]) AS id FROM payslip_lines
    UNION ALL
    SELECT unnest([parent_id, category_id]) FROM setup_records ANTI JOIN candidate USING (id)
), survivor AS (
    SELECT id, parent_id, category_id FROM candidate SEMI JOIN held USING (id)
    UNION
    SELECT id, parent_id, category_id
    FROM candidate JOIN (SELECT unnest([parent_id, category_id]) AS id FROM survivor) USING (id)
)
SELECT id, model, kept, if(kept AND model <> 'rule_category', false, active) AS active
FROM (SELECT *, id IN (SELECT id FROM survivor) AS kept FROM candidate)
