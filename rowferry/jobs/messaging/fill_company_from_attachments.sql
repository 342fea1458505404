WITH lowest AS (
    SELECT link.id, min(a.company_id) AS found
    FROM (SELECT id, unnest(attachment_ids) AS attachment_id FROM messages) link
    JOIN attachments a ON a.id = link.attachment_id
    GROUP BY link.id
)
SELECT DISTINCT id, coalesce(m.company_id, found) AS company_id, m.company_id IS NULL AND found IS NOT NULL AS filled
FROM messages m LEFT JOIN lowest USING (id)
