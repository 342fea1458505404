WITH owner AS (
    SELECT 'company' AS owner_model, id, id AS company_id, true AS custom, feedback AS text, template_id AS link
    FROM companies
    UNION ALL
    SELECT 'department', id, company_id, coalesce(enabled, false), body, category_id
    FROM setup_records WHERE model = 'department'
), created AS (
    SELECT owner_model, id, text,
        greatest((SELECT max(id) FROM setup_records), (SELECT max(link) FROM owner))
            + row_number() OVER (ORDER BY owner_model, id) AS template_id
    FROM owner WHERE link IS NULL AND custom AND text <> '' AND NOT regexp_full_match(text, '\s*\{\s*\}\s*')
), own AS (
    SELECT o.*, coalesce(o.link, c.template_id) AS template_id, c.text AS feedback
    FROM owner o LEFT JOIN created c USING (owner_model, id)
)
SELECT o.owner_model, o.id AS owner_id,
    CASE WHEN o.link IS NOT NULL THEN 'kept' WHEN o.template_id IS NOT NULL THEN 'created'
        WHEN c.template_id IS NOT NULL THEN 'inherited' ELSE 'none' END AS outcome,
    coalesce(o.template_id, c.template_id) AS template_id,
    coalesce(o.feedback, c.feedback) AS feedback
FROM own o
LEFT JOIN own c ON c.owner_model = 'company' AND c.id = o.company_id AND NOT o.custom AND o.link IS NULL
