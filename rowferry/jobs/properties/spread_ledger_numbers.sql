SELECT p.id AS partner_id, c.id AS company_id, ledger_number
FROM partners p JOIN companies c ON p.company_id IS NULL OR p.company_id = c.id
WHERE ledger_number <> 0
