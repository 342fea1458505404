WITH choice AS (
    SELECT link.id, first(t.id ORDER BY t.active DESC NULLS FIRST, t.id) AS preferred,
        if(count(*) > 1, string_agg(t.id::VARCHAR, ',' ORDER BY t.id), NULL) AS candidate_ids
    FROM (SELECT id, unnest(list_distinct(tag_ids)) AS tag_id FROM doc_files) link
    JOIN setup_records t ON t.model = 'tag' AND t.id = link.tag_id
    GROUP BY link.id
)
SELECT id, coalesce(main_tag_id, preferred) AS main_tag_id, candidate_ids FROM doc_files LEFT JOIN choice USING (id)
