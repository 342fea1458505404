SELECT id, if(len(linked) = 1, linked[1], NULL) AS sole_company_id, len(linked) AS link_count
FROM (SELECT id, coalesce(list_distinct(company_ids), []) AS linked FROM partners)
