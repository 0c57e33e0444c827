-- uses: current_card_holders, transaction_fact_load
WITH ends AS (
    SELECT *, 'CONTRACT' AS reason, valid_to AS expires_on FROM current_card_holders
    UNION ALL SELECT *, 'PASSPORT', passport_valid_to FROM current_card_holders
), dated AS (
    SELECT *, (expires_on - (SELECT max(batch_dt) FROM card_source))::INTEGER AS days_left FROM ends
)
SELECT
    card_num, reason, expires_on, days_left, client, phone, count(*) AS txn_count,
    max(trans_date) AS last_used_dt
FROM dated
JOIN transaction_fact_load USING (card_num)
WHERE days_left BETWEEN 0 AND 30
GROUP BY ALL
