-- uses: checked_transactions
SELECT * EXCLUDE (trans_id, trans_date, any_amt)
FROM checked_transactions
WHERE bad_id OR bad_date OR bad_amount
