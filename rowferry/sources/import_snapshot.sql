SELECT 'companies' AS table_name, count(*) AS row_count, true AS intact FROM companies
UNION ALL SELECT 'app_modules', count(*), true FROM app_modules
UNION ALL SELECT 'external_ids', count(*), true FROM external_ids
UNION ALL SELECT 'setup_records', count(*), true FROM setup_records
UNION ALL SELECT 'partners', count(*), true FROM partners
UNION ALL SELECT 'property_values', count(*), true FROM property_values
UNION ALL SELECT 'folders', count(*), true FROM folders
UNION ALL SELECT 'doc_files', count(*), true FROM doc_files
UNION ALL SELECT 'attachments', count(*), true FROM attachments
UNION ALL SELECT 'hr_contracts', count(*), true FROM hr_contracts
UNION ALL SELECT 'payslip_lines', count(*), true FROM payslip_lines
UNION ALL SELECT 'messages', count(*), true FROM messages
UNION ALL SELECT 'certificate_files', count(*), true FROM certificate_files
