WITH sets AS (
    SELECT id, coalesce(list_sort(list_distinct(employers)), []) AS expected,
        coalesce(list_sort(list_distinct(company_ids)), []) AS actual
    FROM partners
    FULL JOIN (
        SELECT employee_id AS id, list(company_id) AS employers
            FROM hr_contracts WHERE employee_id IS NOT NULL GROUP BY 1
    ) USING (id)
)
SELECT id AS partner_id,
    coalesce(array_to_string(expected, ','), '') AS expected_ids,
    coalesce(array_to_string(actual, ','), '') AS actual_ids,
    coalesce(array_to_string([c FOR c IN expected IF NOT list_contains(actual, c)], ','), '') AS lost_ids,
    coalesce(array_to_string([c FOR c IN actual IF NOT list_contains(expected, c)], ','), '') AS extra_ids
FROM sets WHERE expected <> actual
