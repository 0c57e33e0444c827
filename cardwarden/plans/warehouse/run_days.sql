-- The days for which anything was delivered.
SELECT batch_dt AS run_dt FROM txn_drops
UNION SELECT batch_dt FROM terminal_drops
UNION SELECT batch_dt FROM blacklist_drops
UNION SELECT batch_dt FROM card_source
UNION SELECT batch_dt FROM account_source
UNION SELECT batch_dt FROM client_source
