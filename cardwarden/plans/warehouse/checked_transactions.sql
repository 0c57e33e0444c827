-- Every delivered transaction with its typed values and fault flags.
SELECT
    *,
    CASE WHEN regexp_full_match(transaction_id, '[0-9]{1,18}')
        THEN try_cast(transaction_id AS BIGINT) END AS trans_id,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
        AND transaction_date >= '0001'
        THEN try_cast(transaction_date AS TIMESTAMP) END AS trans_date,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+([.,][0-9]+)?')
        THEN round(try_cast(replace(amount, ',', '.') AS DECIMAL(38, 18)), 2) END AS any_amt,
    coalesce(transaction_id <> '' AND trans_id IS NULL, false) AS bad_id,
    coalesce(transaction_date <> '' AND trans_date IS NULL, false) AS bad_date,
    coalesce(amount <> '' AND coalesce(abs(any_amt) >= 100000000, true), false) AS bad_amount
FROM txn_drops
