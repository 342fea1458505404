WITH of_removed AS (
    SELECT * FROM external_ids WHERE module IN (SELECT name FROM app_modules WHERE fate = 'removed')
), rule_group AS (
    FROM (SELECT id, unnest(link_ids) AS group_id FROM setup_records WHERE model = 'access_rule')
    WHERE group_id IS NOT NULL
), released AS (
    SELECT id FROM rule_group GROUP BY id
    HAVING bool_and(EXISTS (SELECT 1 FROM of_removed WHERE model = 'access_group' AND res_id = group_id))
), remaining AS (
    SELECT e.*, coalesce(c.successor, b.successor, a.successor, e.module) AS present
    FROM external_ids e
    LEFT JOIN app_modules a ON a.fate = 'renamed' AND a.name = e.module
    LEFT JOIN app_modules b ON b.fate = 'merged' AND b.name = coalesce(a.successor, e.module)
    LEFT JOIN app_modules c ON c.fate = 'removed' AND c.name = coalesce(b.successor, a.successor, e.module)
    QUALIFY row_number() OVER (PARTITION BY present, e.name ORDER BY present <> e.module, e.id) = 1
), shipped AS (
    SELECT DISTINCT m.name AS present, unnest(m.records).name AS name, true AS is_shipped FROM app_modules m
), due AS (
    SELECT model, res_id AS id, true AS is_due
    FROM remaining e LEFT JOIN shipped USING (present, name)
    WHERE res_id IS NOT NULL
    GROUP BY model, res_id
    HAVING bool_and(
        e.id IN (SELECT id FROM of_removed) AND is_shipped IS NULL
        AND (noupdate IS NOT TRUE OR model = 'access_rule' AND res_id IN (SELECT id FROM released))
    )
), judged AS (
    SELECT id, model, active,
        CASE WHEN is_due IS NULL THEN 'kept'
            WHEN model = 'access_group' AND id IN (
                SELECT group_id FROM rule_group ANTI JOIN (FROM due WHERE model = 'access_rule') USING (id)
            ) THEN 'blocked'
            ELSE 'deleted' END AS outcome
    FROM setup_records
    SEMI JOIN (SELECT model, res_id AS id FROM of_removed) USING (model, id)
    LEFT JOIN due USING (model, id)
    WHERE model IN ('cron', 'access_rule', 'access_group')
), mapped AS (
    FROM app_modules WHERE successor IS NOT NULL AND fate IN ('renamed', 'merged', 'removed')
), route AS (
    SELECT m.name AS module, m.state, coalesce(c.successor, b.successor, a.successor) AS heir
    FROM mapped m
    LEFT JOIN mapped a ON a.fate = 'renamed' AND a.name = m.name
    LEFT JOIN mapped b ON b.fate = 'merged' AND b.name = coalesce(a.successor, m.name)
    LEFT JOIN mapped c ON c.fate = 'removed' AND c.name = coalesce(b.successor, a.successor, m.name)
), written AS (
    FROM remaining
    ANTI JOIN (SELECT model, id AS res_id FROM judged WHERE outcome = 'deleted') USING (model, res_id)
), installed AS (
    SELECT name AS heir FROM app_modules WHERE state = 'installed'
    UNION SELECT successor FROM mapped WHERE state = 'installed' AND fate = 'renamed'
    EXCEPT SELECT name FROM mapped
)
SELECT r.module, heir,
    count(*) FILTER (w.model = e.model AND w.res_id IS NOT DISTINCT FROM e.res_id) AS carried,
    count(w.name) - carried AS replaced,
    count(e.id) - count(w.name) AS gone,
    any_value(coalesce(l.entries, 0)) AS left_behind,
    bool_or(present_heir IS NOT NULL) AS heir_installed,
    heir_installed AND replaced = 0 AND left_behind = 0 AS passed
FROM route r
LEFT JOIN installed i(present_heir) ON present_heir = heir
LEFT JOIN external_ids e ON e.module = r.module
LEFT JOIN written w ON w.present = heir AND w.name = e.name
LEFT JOIN (SELECT present, count(*) AS entries FROM written GROUP BY present) l ON l.present = r.module
WHERE r.state = 'installed'
GROUP BY r.module, heir
