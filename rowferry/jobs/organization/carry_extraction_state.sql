WITH donor AS (
    SELECT * FROM doc_files WHERE extract_state <> 'no_extract_requested'
    QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY id DESC) = 1
)
SELECT p.id,
    if(d.id IS NULL, p.extract_state, d.extract_state) AS extract_state,
    if(d.id IS NULL, p.extract_status, d.extract_status) AS extract_status,
    if(d.id IS NULL, p.extract_uuid, d.extract_uuid) AS extract_uuid,
    d.id AS donor_id,
    d.extract_state = 'waiting_extraction' AS state_processed
FROM partners p
LEFT JOIN donor d ON d.partner_id = p.id AND p.extract_state = 'no_extract_requested' AND p.extract_uuid IS NULL
