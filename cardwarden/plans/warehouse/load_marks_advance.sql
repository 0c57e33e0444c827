-- uses: run_days, transaction_fact_load
WITH dated (table_name, batch_dt, reached) AS (
    SELECT 'fact_transactions', batch_dt, trans_date FROM transaction_fact_load
    UNION ALL SELECT 'fact_blacklist', batch_dt, entry_dt FROM blacklist_drops
    UNION ALL SELECT 'dim_terminals', batch_dt, batch_dt + 1 FROM terminal_drops
    UNION ALL SELECT 'dim_cards', batch_dt, coalesce(update_dt, create_dt) FROM card_source
    UNION ALL SELECT 'dim_accounts', batch_dt, coalesce(update_dt, create_dt) FROM account_source
    UNION ALL SELECT 'dim_clients', batch_dt, coalesce(update_dt, create_dt) FROM client_source
), wanted AS (
    SELECT run_dt, unnest([
        'fact_transactions', 'fact_blacklist', 'dim_terminals',
        'dim_cards', 'dim_accounts', 'dim_clients'
    ]) AS table_name
    FROM run_days
)
SELECT run_dt AS batch_dt, w.table_name, max(reached) AS last_update_dt
FROM wanted AS w
LEFT JOIN dated AS d ON d.table_name = w.table_name AND d.batch_dt <= run_dt
GROUP BY run_dt, w.table_name
