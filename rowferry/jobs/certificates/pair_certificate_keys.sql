-- Bytes are handled as hex, and searched in their escaped text form, since they need not be valid UTF-8.
WITH inline AS (
    SELECT *, try(decode(unhex(regexp_replace(hex(stored), '09|0A|0B|0C|0D|20|(..)', '\1', 'g')))) AS text
    FROM (SELECT id, key_password, unnest(['file', 'embedded']) AS origin, unnest([sign_key, sign_cert])
        AS stored FROM partners)
), file AS (
    SELECT id, origin, key_password,
        if(length(text) % 4 = 0 AND regexp_full_match(text, '([A-Za-z0-9+/]+={0,2})?'), try(from_base64(text)),
            stored)::VARCHAR
            AS content
    FROM inline
), certificate AS (
    SELECT id, nullif(regexp_extract(content, 'CERT:([0-9a-f]{16});', 1), '') AS wanted
        FROM file WHERE origin = 'embedded'
), winner AS (
    SELECT id, origin, key.print, key.lock, wanted
    FROM (SELECT *, regexp_extract(content, 'KEY:([0-9a-f]{16}):([a-z]*);', ['print', 'lock']) AS key FROM file)
    JOIN certificate USING (id)
    WHERE key.print <> '' AND key.lock IN ('', key_password) AND key.print = coalesce(wanted, key.print)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY origin = 'embedded') = 1
)
SELECT id AS partner_id, coalesce(w.origin, 'kept') AS origin, w.wanted IS NOT NULL AS linked, w.print AS fingerprint,
    coalesce(w.lock, f.key_password, '') <> '' AS keeps_password
FROM file f LEFT JOIN winner w USING (id)
WHERE f.origin = 'file' AND f.content <> ''
