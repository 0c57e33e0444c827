-- uses: checked_transactions
SELECT
    trans_id, trans_date, nullif(card_num, '') AS card_num, nullif(oper_type, '') AS oper_type,
    any_amt::DECIMAL(10, 2) AS amt, nullif(oper_result, '') AS oper_result,
    nullif(terminal, '') AS terminal, batch_dt
FROM checked_transactions
WHERE NOT (bad_id OR bad_date OR bad_amount)
