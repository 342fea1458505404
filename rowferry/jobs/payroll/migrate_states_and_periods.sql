SELECT id, c.state AS legacy_state,
    CASE c.state WHEN 'confirm' THEN 'confirmed' WHEN 'cancel' THEN 'canceled' WHEN 'validate' THEN 'done'
        ELSE c.state END AS state,
    coalesce(date_start, create_date::DATE, DATE '2024-01-01') AS date_from,
    coalesce(date_end, (create_date + INTERVAL 1 YEAR)::DATE, DATE '2024-12-31') AS date_to,
    'expense' AS budget_type, 10 AS sequence
FROM hr_contracts c
