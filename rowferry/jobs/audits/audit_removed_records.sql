SELECT m.name AS module, len(list_distinct(any_value(m.obsolete))) AS expected,
    count(e.id) AS entries_left, count(r.id) AS records_left,
    if(expected > 0 AND entries_left = 0, 'PASS', 'FAIL') AS result
FROM app_modules m
LEFT JOIN external_ids e ON e.module = m.name AND list_contains(m.obsolete, e.name)
LEFT JOIN setup_records r ON r.model = e.model AND r.id = e.res_id
WHERE m.obsolete IS NOT NULL
GROUP BY m.name
