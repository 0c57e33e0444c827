-- uses: terminal_snapshots
WITH first_day AS (
    SELECT min(batch_dt) AS day FROM terminal_drops
), listed AS (
    SELECT * FROM terminal_snapshots WHERE batch_dt = (FROM first_day)
), opened AS (
    SELECT * FROM listed AS l
    WHERE NOT EXISTS (FROM stored_terminal_hist WHERE terminal_id = l.terminal_id) OR EXISTS (
        FROM stored_terminal_hist
        WHERE terminal_id = l.terminal_id AND effective_to = '5999-12-31'
            AND terminal_address <> l.terminal_address
    )
), stored AS (
    SELECT *, (FROM first_day) AS day,
        effective_to = '5999-12-31' AND terminal_id IN (SELECT terminal_id FROM opened) AS replaced,
        effective_to = '5999-12-31' AND deleted_flg = 'N' AND terminal_id IS NOT NULL
            AND terminal_id NOT IN (SELECT terminal_id FROM listed) AS vanished
    FROM stored_terminal_hist
), merged AS (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
        CASE WHEN vanished THEN day + 1 WHEN replaced AND effective_from < day + 1 THEN day
            ELSE effective_to END AS effective_to,
        deleted_flg
    FROM stored
    UNION ALL
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, day, DATE '5999-12-31', 'Y'
    FROM stored WHERE vanished
    UNION ALL
    SELECT * EXCLUDE (batch_dt), batch_dt + 1, DATE '5999-12-31', 'N' FROM opened
)
SELECT * REPLACE (
    strftime(effective_from, '%Y-%m-%d %H:%M:%S') AS effective_from,
    strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to
)
FROM merged
