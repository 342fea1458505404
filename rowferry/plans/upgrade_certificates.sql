-- Bytes are handled as hex, and searched in their escaped text form, since they need not be valid UTF-8.
WITH inline AS (
    SELECT id, field, stored,
        try(decode(unhex(regexp_replace(hex(stored), '09|0A|0B|0C|0D|20|(..)', '\1', 'g')))) AS text
    FROM (SELECT id, unnest(['sign_cert', 'sign_key']) AS field, unnest([sign_cert, sign_key]) AS stored FROM partners)
), file AS (
    SELECT 'partners' AS source_model, id AS source_id, field, if(field = 'sign_cert', name, NULL) AS name, company_id,
        tax_number, NULL::TIMESTAMP AS create_date, key_password,
        if(length(text) % 4 = 0 AND regexp_full_match(text, '([A-Za-z0-9+/]+={0,2})?'), try(from_base64(text)), stored)
            AS content
    FROM inline JOIN partners USING (id)
    UNION ALL
    SELECT res_model, res_id, res_field, name, company_id, NULL, create_date, NULL, db_datas
    FROM attachments
    WHERE res_model <> 'partners' AND res_id IS NOT NULL AND res_field IN ('sign_cert', 'sign_key')
    QUALIFY row_number() OVER (PARTITION BY res_model, res_id, res_field ORDER BY id DESC) = 1
), source AS (
    SELECT source_model, source_id, if(c.field IS NULL, k.company_id, c.company_id) AS company_id,
        coalesce(nullif(c.name, ''), source_model || ' ' || source_id) AS name, nullif(k.name, '') AS own_key_name,
        c.tax_number, c.create_date, k.key_password, c.content AS cert, nullif(k.content, ''::BLOB) AS key,
        nullif(regexp_extract(c.content::VARCHAR, 'CERT:([0-9a-f]{16});', 1), '') AS wanted
    FROM (FROM file WHERE field = 'sign_cert') c
    FULL JOIN (FROM file WHERE field = 'sign_key') k USING (source_model, source_id)
), candidate AS (
    SELECT *, regexp_extract(content::VARCHAR, 'KEY:([0-9a-f]{16}):([a-z]*);', ['print', 'lock']) AS found
    FROM (SELECT *, unnest([false, true]) AS embedded, unnest([key, cert]) AS content FROM source WHERE key IS NOT NULL)
), winner AS (
    SELECT source_model, source_id, embedded, found.print, found.lock
    FROM candidate
    WHERE found.print <> '' AND found.lock IN ('', key_password) AND found.print = coalesce(wanted, found.print)
    QUALIFY row_number() OVER (PARTITION BY source_model, source_id ORDER BY embedded) = 1
)
SELECT source_model, source_id, company_id,
    if(wanted IS NULL, NULL, name) AS cert_name,
    if(wanted IS NULL, NULL, sha1(cert)) AS cert_sha1,
    if(wanted IS NULL, NULL, tax_number) AS tax_number,
    if(wanted IS NULL, NULL, create_date) AS create_date,
    if(key IS NULL, NULL, coalesce(own_key_name, name || '.key')) AS key_name,
    if(embedded, sha1('KEY:' || print || ':' || lock || ';'), sha1(key)) AS key_sha1,
    if(key IS NULL, NULL, coalesce(lock, key_password, '') <> '') AS keeps_password,
    coalesce(print = wanted, false) AS linked
FROM source LEFT JOIN winner USING (source_model, source_id)
WHERE wanted IS NOT NULL OR key IS NOT NULL
