WITH reply AS (
    SELECT d.id, max(m.id) AS latest
    FROM doc_files d JOIN messages m ON m.model = 'doc_files' AND m.res_id = d.id AND m.author_id = d.partner_id
    WHERE d.channel = 'chat' AND d.last_reply_id IS NULL
    GROUP BY d.id
)
SELECT id, coalesce(latest, last_reply_id) AS last_reply_id, latest IS NOT NULL AS filled
FROM doc_files LEFT JOIN reply USING (id)
