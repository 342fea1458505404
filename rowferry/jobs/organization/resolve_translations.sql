WITH parsed AS (
    SELECT id, name, body,
        if(try(json_type(name)) = 'OBJECT', try(name::JSON::MAP(VARCHAR, VARCHAR)), NULL) AS names,
        if(try(json_type(body)) = 'OBJECT', try(body::JSON::MAP(VARCHAR, VARCHAR)), NULL) AS bodies
    FROM setup_records
)
SELECT id,
    coalesce(
        if(names IS NULL, name, names['en_US']),
        names[list_min([{size: length(lang), lang: lang} FOR lang IN map_keys(names)]).lang],
        'Unnamed'
    ) AS name_text,
    coalesce(
        if(bodies IS NULL, body, nullif(bodies['en_US'], '')),
        bodies[list_min([{size: length(lang), lang: lang} FOR lang IN map_keys(bodies)]).lang],
        ''
    ) AS body_text
FROM parsed
