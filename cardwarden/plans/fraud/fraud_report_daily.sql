-- uses: fraud_report_backfill
SELECT * EXCLUDE (trans_id, card_num)
FROM fraud_report_backfill
WHERE event_dt::DATE = (SELECT max(batch_dt) FROM terminal_drops)
