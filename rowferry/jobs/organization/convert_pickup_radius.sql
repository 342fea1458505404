WITH unit AS (
    SELECT id, code, (factor::DECIMAL(38, 12) * 1000000000000)::HUGEINT AS factor
    FROM setup_records WHERE model = 'unit' AND factor > 0
), imperial AS (
    SELECT body FROM setup_records WHERE model = 'setting' AND code = 'units.imperial' ORDER BY id DESC LIMIT 1
), wanted AS (
    SELECT * FROM unit WHERE code = if((SELECT body FROM imperial) = '1', 'mi', 'km') ORDER BY id LIMIT 1
), joined AS (
    SELECT p.*, t.id AS new_unit, p.pickup_radius * t.factor AS amount, s.factor AS divisor,
        s.id IS NOT NULL AND t.id IS NOT NULL AND p.radius_unit_id IS DISTINCT FROM t.id AS converted
    FROM partners p
    LEFT JOIN unit s ON s.id = coalesce(p.radius_unit_id, (SELECT min(id) FROM unit WHERE code = 'm'))
    LEFT JOIN wanted t ON true
)
SELECT id,
    if(converted, greatest(1, amount // divisor + if(2 * (amount % divisor) >= divisor, 1, 0)), pickup_radius)::BIGINT
        AS pickup_radius,
    if(converted, new_unit, radius_unit_id) AS radius_unit_id,
    converted
FROM joined
