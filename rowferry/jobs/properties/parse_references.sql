WITH cell AS (
    SELECT id, unnest(['res_id', 'value_reference']) AS column_name, unnest([res_id, value_reference]) AS text
    FROM property_values
), parts AS (
    SELECT *, nullif(split_part(text, ',', 1), '') AS ref_model,
        if(contains(text, ','), substr(text, strpos(text, ',') + 1), NULL) AS rest
    FROM cell WHERE text IS NOT NULL
), judged AS (
    SELECT *,
        CASE WHEN ref_model IS NOT NULL AND regexp_full_match(rest, '[0-9]{1,18}') THEN 'ok'
            WHEN text = '' OR rest = '' THEN 'empty' ELSE 'malformed' END AS status
    FROM parts
)
SELECT id, column_name, ref_model, if(status = 'ok', try_cast(rest AS BIGINT), NULL) AS ref_id, status FROM judged
