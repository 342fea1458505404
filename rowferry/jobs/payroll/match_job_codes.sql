SELECT c.id, c.job_code, coalesce(c.job_code_id, j.id) AS job_code_id,
    CASE WHEN c.job_code_id IS NOT NULL THEN 'kept' WHEN j.id IS NOT NULL THEN 'matched'
        WHEN coalesce(trim(c.job_code, ' '), '') IN ('', '0') THEN 'blank' ELSE 'unresolved' END AS outcome
FROM hr_contracts c
LEFT JOIN (SELECT code, min(id) AS id FROM setup_records WHERE model = 'job_code' GROUP BY code) j
    ON j.code = trim(c.job_code, ' ')
