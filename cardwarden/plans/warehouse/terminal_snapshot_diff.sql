-- uses: terminal_days
SELECT
    terminal_id, batch_dt,
    CASE WHEN new IS NULL THEN 'REMOVED' WHEN old IS NOT NULL THEN 'CHANGED'
        WHEN days_listed = 1 THEN 'NEW' ELSE 'RETURNED' END AS change_type,
    change_type = 'CHANGED' AND old.terminal_type IS DISTINCT FROM new.terminal_type
        AS type_changed,
    change_type = 'CHANGED' AND old.terminal_city IS DISTINCT FROM new.terminal_city
        AS city_changed,
    change_type = 'CHANGED' AND old.terminal_address IS DISTINCT FROM new.terminal_address
        AS address_changed,
    old.terminal_address AS old_address, new.terminal_address AS new_address
FROM terminal_days
