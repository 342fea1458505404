WITH parsed AS (
    SELECT id, name, body,
        if(try(json_type(name)) = 'OBJECT', try(name::JSON::MAP(VARCHAR, VARCHAR)), NULL) AS names,
        if(try(json_type(body)) = 'OBJECT', try(body::JSON::MAP(VARCHAR, VARCHAR)), NULL) AS bodies
    FROM setup_records WHERE model = 'view' AND enabled
)
SELECT id AS view_id,
    row_number() OVER (ORDER BY id) AS addenda_id,
    coalesce(if(names IS NULL, name, names['en_US']), 'Addenda') AS name,
    coalesce(
        if(bodies IS NULL, body, bodies['en_US']),
        bodies[list_min([{size: length(lang), lang: lang} FOR lang IN map_keys(bodies)]).lang],
        ''
    ) AS arch,
    (SELECT count(*) FROM partners p WHERE p.addenda_view_id = parsed.id) AS partner_count
FROM parsed
