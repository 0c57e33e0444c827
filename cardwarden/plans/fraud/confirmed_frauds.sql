SELECT DISTINCT transaction_id::BIGINT AS trans_id
FROM disputes
WHERE outcome = 'FRAUD' AND regexp_full_match(transaction_id, '[0-9]{1,18}')
