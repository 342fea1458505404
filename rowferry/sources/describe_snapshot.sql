-- The row and key counts, for an export that has no optional part except hr_contracts.tax_option.
SELECT 'companies' AS table_name, 'read' AS status, count(*) AS row_count, count(DISTINCT id) AS key_count,
    '' AS absent_columns
FROM companies
UNION ALL SELECT 'app_modules', 'read', count(*), count(DISTINCT name), '' FROM app_modules
UNION ALL SELECT 'external_ids', 'read', count(*), count(DISTINCT id), '' FROM external_ids
UNION ALL SELECT 'setup_records', 'read', count(*), count(DISTINCT id), '' FROM setup_records
UNION ALL SELECT 'partners', 'read', count(*), count(DISTINCT id), 'barcode,fax' FROM partners
UNION ALL SELECT 'property_values', 'read', count(*), count(DISTINCT id), '' FROM property_values
UNION ALL SELECT 'folders', 'read', count(*), count(DISTINCT id), '' FROM folders
UNION ALL SELECT 'doc_files', 'read', count(*), count(DISTINCT id), '' FROM doc_files
UNION ALL SELECT 'attachments', 'read', count(*), count(DISTINCT id), '' FROM attachments
UNION ALL SELECT 'hr_contracts', 'read', count(*), count(DISTINCT id), 'work_country' FROM hr_contracts
UNION ALL SELECT 'payslip_lines', 'read', count(*), count(DISTINCT id), '' FROM payslip_lines
UNION ALL SELECT 'messages', 'read', count(*), count(DISTINCT id), '' FROM messages
UNION ALL SELECT 'vehicles', 'absent', NULL, NULL, NULL
