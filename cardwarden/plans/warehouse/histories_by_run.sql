-- The three audited histories as they stood after each run, side by side in one table.
-- uses: run_days, source_versions
SELECT
    run_dt, source_table,
    CASE WHEN source_table = 'card_source' THEN rtrim(source_key, ' ') ELSE source_key END AS key,
    c.account AS account_num, valid_to, client, passport_num, passport_valid_to, phone,
    concat(last_name, ' ', first_name, ' ', patronymic) AS fio, effective_from,
    lead(effective_from, 1, TIMESTAMP '5999-12-31')
        OVER (PARTITION BY run_dt, source_table, source_key ORDER BY effective_from) AS effective_to
FROM (
    SELECT * FROM source_versions JOIN run_days ON made_dt <= run_dt
    QUALIFY made_dt
        = max(made_dt) OVER (PARTITION BY run_dt, source_table, source_key, effective_from)
)
LEFT JOIN card_source AS c ON source_key = c.card_num AND row_dt = c.batch_dt
LEFT JOIN account_source AS a ON source_key = a.account AND row_dt = a.batch_dt
LEFT JOIN client_source AS p ON source_key = p.client_id AND row_dt = p.batch_dt
