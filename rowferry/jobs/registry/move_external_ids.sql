SELECT id, if(outcome = 'moved', 'geo', module) AS module, name, model, res_id, outcome
FROM (
    SELECT *,
        CASE WHEN module <> 'geo_services' OR model <> 'cities' THEN 'kept'
            WHEN name IN (SELECT name FROM external_ids WHERE module = 'geo') THEN 'blocked'
            ELSE 'moved' END AS outcome
    FROM external_ids
)
