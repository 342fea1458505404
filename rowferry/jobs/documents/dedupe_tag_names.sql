WITH tag AS (
    SELECT id, list_sort(map_entries(
        if(try(json_type(name)) = 'OBJECT', try(name::JSON::MAP(VARCHAR, VARCHAR)), MAP {'en_US': name})
    )) AS texts
    FROM setup_records WHERE model = 'tag' AND name IS NOT NULL
), renamed AS (
    SELECT id, copy_no, [{lang: t.key, name: t.value || if(copy_no = 1, '',
        ' (' || copy_no || ')')} FOR t IN texts] AS texts
    FROM (SELECT *, row_number() OVER (PARTITION BY texts ORDER BY id) AS copy_no FROM tag)
)
SELECT id, unnest(texts, recursive := true), copy_no, collides
FROM (SELECT *, count(*) OVER (PARTITION BY texts) > 1 AS collides FROM renamed)
