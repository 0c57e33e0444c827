-- uses: source_histories
SELECT account AS account_num, valid_to, client, effective_from, effective_to, deleted_flg
FROM source_histories
JOIN account_source
    ON source_table = 'account_source' AND source_key = account AND row_dt = batch_dt
