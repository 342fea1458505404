WITH migrated AS (
    SELECT res_id, sha1(db_datas) AS cert_sha1, row_number() OVER (ORDER BY res_id) AS new_id
    FROM (
        SELECT * FROM attachments WHERE res_model = 'edi_certificates' AND res_field = 'sign_cert'
            AND res_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY id DESC) = 1
    )
    WHERE regexp_matches(db_datas::VARCHAR, 'CERT:[0-9a-f]{16};')
)
SELECT id, d.certificate_id AS legacy_id,
    CASE WHEN d.certificate_id IS NULL THEN 'none' WHEN new_id IS NULL THEN 'unmapped' ELSE 'relinked' END AS outcome,
    new_id AS certificate_id, cert_sha1
FROM doc_files d LEFT JOIN migrated ON res_id = d.certificate_id
