WITH found AS (
    SELECT d.id, count(a.id) AS attachment_count, max(a.db_datas) AS content, max(a.checksum) AS checksum
    FROM doc_files d LEFT JOIN attachments a ON a.res_model = 'doc_files' AND a.res_field = 'datas' AND a.res_id = d.id
    WHERE d.type = 'binary'
    GROUP BY d.id
)
SELECT id, attachment_count,
    CASE WHEN attachment_count = 0 THEN 'missing' WHEN attachment_count > 1 THEN 'several'
        WHEN coalesce(octet_length(content), 0) = 0 THEN 'empty'
        WHEN checksum IS DISTINCT FROM sha1(content) THEN 'altered' ELSE 'ok' END AS status,
    if(status IN ('ok', 'altered'), sha1(content), NULL) AS actual_sha1,
    if(status IN ('ok', 'altered'), octet_length(content), NULL) AS actual_size
FROM found
