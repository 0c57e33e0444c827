-- The rows of the three audited sources, with the mark before their day.
WITH copies AS (
    SELECT 'card_source' AS source_table, card_num AS source_key, [account] AS attributes,
        create_dt, update_dt, batch_dt
    FROM card_source
    UNION ALL
    SELECT 'account_source', account, [valid_to::VARCHAR, client], create_dt, update_dt, batch_dt
    FROM account_source
    UNION ALL
    SELECT 'client_source', client_id,
        [last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num,
            passport_valid_to::VARCHAR, phone],
        create_dt, update_dt, batch_dt
    FROM client_source
), marked AS (
    SELECT *, coalesce(update_dt, create_dt) AS change_dt, (
        SELECT max(coalesce(update_dt, create_dt)) FROM copies
        WHERE source_table = today.source_table AND batch_dt < today.batch_dt
    ) AS mark_dt
    FROM copies AS today
)
SELECT *, change_dt IS NOT NULL AND (mark_dt IS NULL OR change_dt > mark_dt) AS extracted
FROM marked
