WITH mapping AS (
    SELECT d.id, min(i.id) AS expected_id
    FROM setup_records d LEFT JOIN setup_records i ON i.model = 'input_type' AND i.code = d.code
    WHERE d.model = 'deduction_type'
    GROUP BY d.id
)
SELECT deduction_type_id, m.id IS NOT NULL AS source_exists, expected_id, count(*) AS line_count,
    count(*) FILTER (input_type_id = expected_id) AS correct,
    count(*) FILTER (input_type_id IS NULL) AS unlinked,
    count(input_type_id) FILTER (input_type_id IS DISTINCT FROM expected_id) AS wrong,
    bool_and(coalesce(input_type_id = expected_id, false)) AS passed
FROM payslip_lines LEFT JOIN mapping m ON m.id = deduction_type_id
WHERE deduction_type_id IS NOT NULL
GROUP BY 1, 2, 3
