WITH account AS (
    SELECT * FROM (SELECT p.id AS employee_id, unnest(pension_accounts, recursive := true) FROM partners p)
    WHERE id IS NOT NULL
), matches AS (
    SELECT employee_id, fund_id, list(id ORDER BY active DESC NULLS FIRST, date_from DESC NULLS LAST, id) AS ids
    FROM account GROUP BY ALL
), payment AS (
    SELECT l.*, coalesce(pension_account_id, ids[1]) AS account_id,
        CASE WHEN list_contains(ids, pension_account_id) THEN 'kept' WHEN pension_account_id IS NOT NULL THEN 'mismatch'
            WHEN ids IS NOT NULL THEN 'linked' ELSE 'created' END AS outcome
    FROM payslip_lines l LEFT JOIN matches USING (employee_id, fund_id)
    WHERE l.employee_id IS NOT NULL AND l.fund_id IS NOT NULL
), placeholder AS (
    SELECT employee_id, fund_id, outcome, first(date_from ORDER BY id) AS placeholder_from,
        greatest((SELECT max(id) FROM account), (SELECT max(pension_account_id) FROM payslip_lines), 0)
            + row_number() OVER (ORDER BY employee_id, fund_id) AS placeholder_id
    FROM payment WHERE outcome = 'created' GROUP BY employee_id, fund_id, outcome
)
SELECT id, outcome, account_id, placeholder_id, placeholder_from
FROM payment LEFT JOIN placeholder USING (employee_id, fund_id, outcome)
