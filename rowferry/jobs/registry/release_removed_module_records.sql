WITH entry AS (
    SELECT * FROM external_ids WHERE module IN (SELECT name FROM app_modules WHERE fate = 'removed')
), orphaned AS (
    SELECT id
    FROM (SELECT id, unnest(link_ids) AS group_id FROM setup_records WHERE model = 'access_rule')
    WHERE group_id IS NOT NULL
    GROUP BY id
    HAVING bool_and(EXISTS (SELECT 1 FROM entry WHERE model = 'access_group' AND res_id = group_id))
), judged AS (
    SELECT e.*, r.active,
        CASE WHEN e.model = 'cron' AND r.active THEN 'archived'
            WHEN e.model = 'access_rule' AND e.noupdate AND r.id IN (SELECT id FROM orphaned) THEN 'released'
            ELSE 'none' END AS action
    FROM entry e LEFT JOIN setup_records r ON r.model = e.model AND r.id = e.res_id
    WHERE e.model IN ('cron', 'access_rule')
)
SELECT id, model, res_id, action,
    if(action = 'released', false, noupdate) AS noupdate, if(action = 'archived', false, active) AS active
FROM judged
