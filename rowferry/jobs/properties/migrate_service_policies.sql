WITH existing AS (
    SELECT id AS policy_id, unnest(list_distinct(link_ids)) AS partner_id FROM setup_records WHERE model = 'sla_policy'
), chosen AS (
    SELECT s.id, p.id
    FROM property_values v
    JOIN partners p ON p.id = try_cast(regexp_extract(res_id, '^partners,([0-9]{1,18})$', 1) AS BIGINT)
    JOIN setup_records s ON s.id = try_cast(regexp_extract(value_reference, '^sla_policy,([0-9]{1,18})$', 1) AS BIGINT)
    WHERE v.model = 'partners' AND v.field = 'sla_policy' AND s.model = 'sla_policy'
)
SELECT *, false AS added FROM existing
UNION ALL
SELECT *, true FROM (FROM chosen EXCEPT FROM existing)
