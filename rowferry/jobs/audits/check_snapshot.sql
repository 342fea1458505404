WITH counted AS (
    SELECT 'G1' AS code, 'base' AS module, count(state) AS checked,
        count(*) FILTER (state NOT IN ('installed', 'uninstalled', 'uninstallable')) AS failed
    FROM app_modules
    UNION ALL SELECT 'G2', 'base', count(*), count(*) FILTER (module NOT IN (SELECT name FROM app_modules))
        FROM external_ids
    UNION ALL SELECT 'G3', 'base', count(*), count(*) - count(model) FROM messages
    UNION ALL SELECT 'D1', 'documents', count(*), count(*) - count(owner_id) FROM doc_files
    UNION ALL SELECT 'D2', 'documents', count(*), count(*) - count(name) FROM doc_files WHERE type = 'folder'
    UNION ALL SELECT 'P1', 'payroll', count(*), count(*) - count(slip_id) FROM payslip_lines
    UNION ALL SELECT 'F1', 'fleet', count(*), count(*) - count(owner_id) FROM doc_files
), guarded AS (
    SELECT *, module IN (SELECT name FROM app_modules WHERE state = 'installed') AS runs FROM counted
)
SELECT code, if(checked > 0 AND failed = 0, 'PASS', 'FAIL') AS result, checked, failed FROM guarded WHERE runs
UNION ALL SELECT code, 'SKIP', NULL, NULL FROM guarded WHERE NOT runs
UNION ALL VALUES ('P2', 'SKIP', NULL, NULL), ('X1', 'FAIL', NULL, NULL)
