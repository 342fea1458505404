WITH setting AS (
    SELECT code, body FROM setup_records WHERE model = 'setting'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY id DESC) = 1
), implied AS (
    SELECT feature.name
    FROM external_ids common
    JOIN setup_records g ON g.model = 'access_group' AND g.id = common.res_id
    JOIN external_ids feature ON feature.module = 'payroll' AND list_contains(g.link_ids, feature.res_id)
    WHERE common.module = 'base' AND common.name = 'group_user'
)
SELECT id,
    coalesce((SELECT body FROM setting WHERE code = 'phone.server'), phone_server) AS phone_server,
    coalesce((SELECT body FROM setting WHERE code = 'phone.mode'
        AND body IN ('demo', 'prod')), phone_mode) AS phone_mode,
    coalesce(sync_url, if(syncs, (SELECT nullif(body, '') FROM setting WHERE code = 'sync.url'), NULL)) AS sync_url,
    coalesce(sync_account, if(syncs, (SELECT nullif(body, '') FROM setting WHERE code = 'sync.account'), NULL))
        AS sync_account,
    'group_rates' IN (SELECT name FROM implied) AS show_rates,
    'group_leaderboard' IN (SELECT name FROM implied) AS show_leaderboard
FROM (SELECT *, sync_enabled OR sync_ref IS NOT NULL AS syncs FROM companies)
