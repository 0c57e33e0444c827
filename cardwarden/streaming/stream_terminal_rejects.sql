-- uses: transaction_fact_load
SELECT
    terminal, date_trunc('hour', trans_date) AS hour_start, count(*) AS txn_count,
    count(*) FILTER (oper_result = 'REJECT') AS reject_count,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amt
FROM transaction_fact_load
WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY ALL
