SELECT reason, table_name, count(*) AS record_count, array_to_string(list(id ORDER BY id)[:20], ', ') AS first_ids
FROM (
    SELECT 'ignored_signer' AS reason, 'doc_files' AS table_name, id
        FROM doc_files WHERE sign_ignored AND sign_state = 'sent'
    UNION ALL SELECT 'missing_folder', 'doc_files', id FROM doc_files WHERE folder_id NOT IN (SELECT id FROM folders)
    UNION ALL SELECT 'flags_differ', 'partners', id
        FROM partners WHERE (disabled IS TRUE) <> (disability_exempt IS TRUE)
    UNION ALL SELECT 'several_companies', 'partners', id FROM partners WHERE len(list_distinct(company_ids)) > 1
    UNION ALL
    SELECT 'unknown_job_code', 'hr_contracts', id FROM hr_contracts
    WHERE job_code_id IS NULL AND trim(job_code, ' ') NOT IN ('', '0')
        AND NOT EXISTS (SELECT 1 FROM setup_records WHERE model = 'job_code' AND code = trim(job_code, ' '))
)
GROUP BY ALL
