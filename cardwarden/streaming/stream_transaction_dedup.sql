-- uses: transaction_fact_load
SELECT * EXCLUDE (batch_dt), min(batch_dt) AS first_batch_dt FROM transaction_fact_load GROUP BY ALL
