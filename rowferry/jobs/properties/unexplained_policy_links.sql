WITH explained AS (
    SELECT id AS policy_id, unnest(link_ids) AS partner_id FROM setup_records WHERE model = 'sla_policy'
    UNION
    SELECT s.id, try_cast(regexp_extract(res_id, '^partners,([0-9]{1,18})$', 1) AS BIGINT)
    FROM property_values v
    JOIN setup_records s ON s.id = try_cast(regexp_extract(value_reference, '^sla_policy,([0-9]{1,18})$', 1) AS BIGINT)
    WHERE v.model = 'partners' AND v.field = 'sla_policy' AND s.model = 'sla_policy'
)
SELECT policy_id, partner_id, count(*) AS file_count, string_agg(id::VARCHAR, ',' ORDER BY id) AS file_ids
FROM (SELECT id, partner_id, unnest(list_distinct(policy_ids)) AS policy_id FROM doc_files)
ANTI JOIN explained USING (policy_id, partner_id)
WHERE partner_id IN (SELECT id FROM partners)
GROUP BY ALL
