WITH stored AS (
    SELECT module, name FROM external_ids WHERE module IN (SELECT name FROM app_modules WHERE state = 'installed')
), shipped AS (
    SELECT * FROM (SELECT m.name AS module, unnest(m.records).name AS name FROM app_modules m WHERE state = 'installed')
    WHERE name IS NOT NULL
)
SELECT *, 'only_before' AS side FROM (FROM stored EXCEPT FROM shipped)
UNION ALL
SELECT *, 'only_after' FROM (FROM shipped EXCEPT FROM stored)
