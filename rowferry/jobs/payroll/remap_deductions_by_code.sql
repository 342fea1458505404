WITH by_code AS (
    SELECT code, min(id) FILTER (model = 'input_type') AS input_id, min(id) FILTER (model = 'deduction_type') AS eldest
    FROM setup_records GROUP BY code
), judged AS (
    SELECT l.id, coalesce(l.input_type_id, input_id) AS input_type_id, eldest,
        CASE WHEN l.input_type_id IS NOT NULL THEN 'kept' WHEN l.deduction_type_id IS NULL THEN 'none'
            WHEN input_id IS NOT NULL THEN 'matched' WHEN d.code IS NOT NULL THEN 'new_type'
            ELSE 'unresolved' END AS outcome
    FROM payslip_lines l
    LEFT JOIN setup_records d ON d.model = 'deduction_type' AND d.id = l.deduction_type_id
    LEFT JOIN by_code ON by_code.code = d.code
)
SELECT id, outcome, input_type_id, if(outcome = 'new_type', eldest, NULL) AS new_type_origin_id FROM judged
