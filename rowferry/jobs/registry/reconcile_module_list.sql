WITH undone AS (
    SELECT m.name, f.name AS new_name, f.installable, f.required
    FROM app_modules m
    JOIN app_modules f ON f.name = m.former_name AND f.state IS NULL AND f.installable AND f.release_author = m.author
    WHERE m.state IS NOT NULL AND m.installable IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY f.name ORDER BY m.name) = 1
)
SELECT m.name, coalesce(u.new_name, m.name) AS new_name, u.name IS NOT NULL AS restored,
    CASE WHEN if(u.name IS NULL, m.required, u.required)
        AND m.state IN ('uninstalled', 'uninstallable') THEN 'to install'
        WHEN m.state = 'uninstalled' AND coalesce(u.installable, m.installable) IS NOT TRUE THEN 'uninstallable'
        ELSE m.state END AS new_state,
    (SELECT count(*) FROM external_ids e WHERE e.module = u.name) AS moved_entries
FROM app_modules m LEFT JOIN undone u ON u.name = m.name
WHERE m.state IS NOT NULL
