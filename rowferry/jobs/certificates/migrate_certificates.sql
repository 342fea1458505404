-- Bytes are handled as hex, and searched in their escaped text form, since they need not be valid UTF-8.
WITH inline AS (
    SELECT id, field, stored,
        try(decode(unhex(regexp_replace(hex(stored), '09|0A|0B|0C|0D|20|(..)', '\1', 'g')))) AS text
    FROM (SELECT id, unnest(['sign_cert', 'sign_key']) AS field, unnest([sign_cert, sign_key]) AS stored FROM partners)
    WHERE stored IS NOT NULL
), file AS (
    SELECT 'partners' AS source_model, id AS source_id, field, p.name, p.active IS NOT FALSE AS active, key_password,
        if(length(text) % 4 = 0 AND regexp_full_match(text, '([A-Za-z0-9+/]+={0,2})?'), try(from_base64(text)), stored)
            AS content
    FROM inline JOIN partners p USING (id)
    UNION ALL
    SELECT res_model, res_id, res_field, if(res_field = 'sign_cert', name, NULL), true, NULL, db_datas
    FROM attachments
    WHERE res_model <> 'partners' AND res_id IS NOT NULL AND res_field IN ('sign_cert', 'sign_key')
    QUALIFY row_number() OVER (PARTITION BY res_model, res_id, res_field ORDER BY id DESC) = 1
), source AS (
    SELECT *, regexp_matches(cert::VARCHAR, 'CERT:[0-9a-f]{16};') IS TRUE AS valid,
        nullif(regexp_extract(cert::VARCHAR, 'CERT:([0-9a-f]{16});', 1), '') AS wanted
    FROM (
        SELECT source_model, source_id, active, key_password, max(name) AS name,
            max(content) FILTER (field = 'sign_cert' AND octet_length(content) > 0) AS cert,
            max(content) FILTER (field = 'sign_key' AND octet_length(content) > 0) AS key
        FROM file GROUP BY ALL
    )
), candidate AS (
    SELECT *, regexp_extract(content::VARCHAR, 'KEY:([0-9a-f]{16}):([a-z]*);', ['print', 'lock']) AS found
    FROM (SELECT *, unnest([false, true]) AS embedded, unnest([key, cert]) AS content FROM source WHERE key IS NOT NULL)
), winner AS (
    SELECT source_model, source_id, embedded, found.print, found.lock
    FROM candidate
    WHERE found.print <> '' AND found.lock IN ('', key_password) AND found.print = coalesce(wanted, found.print)
    QUALIFY row_number() OVER (PARTITION BY source_model, source_id ORDER BY embedded) = 1
)
SELECT source_model, source_id, coalesce(nullif(name, ''), source_model || ' ' || source_id) AS name, active,
    CASE WHEN cert IS NULL THEN 'empty' WHEN valid THEN 'created' ELSE 'invalid' END AS cert_status,
    if(valid, sha1(cert), NULL) AS cert_sha1,
    if(embedded, sha1('KEY:' || print || ':' || lock || ';'), sha1(key)) AS key_sha1,
    if(valid, row_number() OVER (PARTITION BY valid ORDER BY source_model, source_id), NULL) AS certificate_id,
    if(key IS NULL, NULL, row_number() OVER (PARTITION BY key IS NULL ORDER BY source_model, source_id)) AS key_id
FROM source LEFT JOIN winner USING (source_model, source_id)
