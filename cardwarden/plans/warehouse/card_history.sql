-- uses: source_histories
SELECT card_num, account AS account_num, effective_from, effective_to, deleted_flg
FROM source_histories
JOIN card_source ON source_table = 'card_source' AND source_key = card_num AND row_dt = batch_dt
