SELECT id,
    if(d.sign_state = 'refused', 'canceled', d.sign_state) AS sign_state,
    coalesce(reference_doc, if(d.sign_state IS NULL, NULL, 'hr_contracts,' || contract_id)) AS reference_doc,
    coalesce(sign_ignored AND d.sign_state = 'sent', false) AS needs_review
FROM doc_files d
