-- The size of every table after an uninterrupted run of all days.
-- uses: transaction_fact_load, blacklist_fact_load, daily_warehouse_run
-- uses: terminal_history, card_history, account_history, client_history
SELECT 'dim_terminals' AS table_name, count(*) AS row_count,
    count(*) FILTER (effective_to = '5999-12-31') AS open_rows,
    count(*) FILTER (deleted_flg = 'Y') AS deleted_rows
FROM terminal_history
UNION ALL
SELECT 'dim_cards', count(*),
    count(*) FILTER (effective_to = '5999-12-31'), count(*) FILTER (deleted_flg = 'Y')
FROM card_history
UNION ALL
SELECT 'dim_accounts', count(*),
    count(*) FILTER (effective_to = '5999-12-31'), count(*) FILTER (deleted_flg = 'Y')
FROM account_history
UNION ALL
SELECT 'dim_clients', count(*),
    count(*) FILTER (effective_to = '5999-12-31'), count(*) FILTER (deleted_flg = 'Y')
FROM client_history
UNION ALL SELECT 'fact_transactions', count(*), NULL, NULL FROM transaction_fact_load
UNION ALL SELECT 'fact_blacklist', count(*), NULL, NULL FROM blacklist_fact_load
UNION ALL SELECT 'fraud_report', count(*), NULL, NULL FROM daily_warehouse_run
