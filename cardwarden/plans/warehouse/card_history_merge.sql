WITH listed AS (
    SELECT * FROM card_source WHERE batch_dt = (SELECT min(batch_dt) FROM card_source)
), extracted AS (
    SELECT * FROM listed
    WHERE coalesce(update_dt, create_dt) > (
        SELECT coalesce(max(last_update_dt), '-infinity') FROM stored_marks
        WHERE schema_name = 'dwh' AND table_name = 'dim_cards'
    )
), stored AS (
    SELECT h.*, update_dt, (SELECT min(batch_dt) FROM listed) AS day,
        effective_to = '5999-12-31' AND effective_from < update_dt AS replaced,
        effective_to = '5999-12-31' AND deleted_flg = 'N'
            AND h.card_num NOT IN (SELECT card_num FROM listed) AS vanished
    FROM stored_card_hist AS h
    LEFT JOIN extracted USING (card_num)
), merged AS (
    SELECT card_num, account_num, effective_from,
        CASE WHEN vanished THEN day + 1 WHEN replaced THEN update_dt - INTERVAL 1 DAY
            ELSE effective_to END AS effective_to,
        deleted_flg
    FROM stored
    UNION ALL
    SELECT card_num, account_num, day, DATE '5999-12-31', 'Y' FROM stored WHERE vanished
    UNION ALL
    SELECT card_num, account, coalesce(update_dt, create_dt), DATE '5999-12-31', 'N' FROM extracted
)
SELECT * REPLACE (
    strftime(effective_from, '%Y-%m-%d %H:%M:%S') AS effective_from,
    strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to
)
FROM merged
