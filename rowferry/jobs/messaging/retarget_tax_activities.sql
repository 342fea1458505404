SELECT DISTINCT m.id, if(c.employee_id IS NULL, m.model, 'partners') AS model,
    coalesce(c.employee_id, m.res_id) AS res_id, c.employee_id IS NOT NULL AS moved
FROM messages m
LEFT JOIN hr_contracts c ON c.id = if(m.kind = 'tax_activity' AND m.model = 'hr_contracts', m.res_id, NULL)
