SELECT id, if(outcome = 'quarantined', 'legacy_' || name, name) AS name, outcome,
    if(outcome = 'blocked', NULL, regexp_extract(name, '[0-9]+')::BIGINT) AS company_id
FROM (
    SELECT id, name,
        CASE WHEN starts_with(name, 'legacy_') THEN 'earlier'
            WHEN 'legacy_' || name IN (SELECT name FROM external_ids WHERE module = 'ledger') THEN 'blocked'
            ELSE 'quarantined' END AS outcome
    FROM external_ids
    WHERE module = 'ledger' AND model = 'account_groups' AND regexp_full_match(name, '(legacy_)?[0-9]{1,18}_grp[0-9]+')
)
