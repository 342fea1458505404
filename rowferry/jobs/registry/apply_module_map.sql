WITH moved AS (
    SELECT e.id, e.module AS old_module, coalesce(c.successor, b.successor, a.successor, e.module) AS module,
        e.name, e.model, e.res_id
    FROM external_ids e
    LEFT JOIN app_modules a ON a.fate = 'renamed' AND a.name = e.module
    LEFT JOIN app_modules b ON b.fate = 'merged' AND b.name = coalesce(a.successor, e.module)
    LEFT JOIN app_modules c ON c.fate = 'removed' AND c.name = coalesce(b.successor, a.successor, e.module)
), ranked AS (
    SELECT *, first_value(id) OVER (PARTITION BY module, name ORDER BY module <> old_module, id) AS winner FROM moved
)
SELECT * EXCLUDE (winner),
    CASE WHEN winner <> id THEN 'clash' WHEN module <> old_module THEN 'moved' ELSE 'kept' END AS outcome,
    nullif(winner, id) AS winner_id
FROM ranked
