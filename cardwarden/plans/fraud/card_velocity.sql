-- uses: transaction_fact_load
SELECT
    trans_id, trans_date, card_num, count(*) OVER last_hour AS txns_1h,
    coalesce(sum(amt) OVER last_hour, 0)::DECIMAL(20, 2) AS amt_1h,
    count(*) FILTER (oper_result = 'REJECT') OVER (
        by_card RANGE BETWEEN 1199 PRECEDING AND 1 PRECEDING
    ) AS rejects_20m,
    date_diff('second', max(trans_date) OVER (
        by_card RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), trans_date) AS idle_seconds
FROM transaction_fact_load
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW by_card AS (PARTITION BY card_num ORDER BY epoch(trans_date)::BIGINT),
    last_hour AS (by_card RANGE BETWEEN 3599 PRECEDING AND 1 PRECEDING)
