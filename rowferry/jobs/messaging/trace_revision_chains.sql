WITH RECURSIVE revision AS MATERIALIZED (
    SELECT r.id, min(p.id) AS parent_id
    FROM messages r
    LEFT JOIN messages p
        ON p.kind = 'revision' AND p.model = r.model AND p.res_id = r.res_id AND p.uuid = nullif(r.parent_uuid, '')
    WHERE r.kind = 'revision'
    GROUP BY r.id
), chain AS (
    SELECT id, id AS root_id, 0::BIGINT AS depth FROM revision WHERE parent_id IS NULL
    UNION ALL
    SELECT r.id, root_id, depth + 1 FROM revision r JOIN chain ON r.parent_id = chain.id
)
SELECT id, root_id, depth, root_id IS NULL AS looped FROM revision LEFT JOIN chain USING (id)
