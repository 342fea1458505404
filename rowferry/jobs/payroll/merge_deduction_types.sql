WITH input_type AS (
    SELECT * FROM setup_records WHERE model = 'input_type'
), deduction AS (
    SELECT * FROM setup_records WHERE model = 'deduction_type'
), judged AS (
    SELECT *, enabled IS NOT TRUE AND EXISTS (SELECT 1 FROM deduction d WHERE d.code = i.code) AS updated,
        EXISTS (SELECT 1 FROM deduction d WHERE d.code = i.code AND d.open_ended) AS offered
    FROM input_type i
)
SELECT id AS origin_id, id, code, if(updated, 'updated', 'unchanged') AS action,
    if(updated, true, enabled) AS enabled, if(updated, offered OR open_ended IS TRUE, open_ended) AS open_ended
FROM judged
UNION ALL
SELECT id, (SELECT max(id) FROM setup_records) + row_number() OVER (ORDER BY id), code, 'inserted', true,
    open_ended IS TRUE
FROM deduction ANTI JOIN input_type USING (code)
