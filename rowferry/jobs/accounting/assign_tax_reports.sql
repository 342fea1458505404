WITH choice AS (
    SELECT c.id AS company_id, min(r.id) AS lowest, count(*) AS candidates
    FROM companies c
    JOIN setup_records r ON r.model = 'tax_report' AND r.enabled AND r.country = c.country
    JOIN setup_records root ON root.model = 'tax_report' AND root.id = r.parent_id
    GROUP BY c.id
)
SELECT id, if(due, lowest, report_id) AS report_id, if(due, coalesce(candidates, 0), NULL) AS candidate_count
FROM (SELECT *, closing_date IS NOT NULL AND report_id IS NULL AS due FROM payslip_lines)
LEFT JOIN choice USING (company_id)
