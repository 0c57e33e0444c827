-- uses: checked_transactions
WITH delivered AS (
    SELECT *, NOT (bad_id OR bad_date OR bad_amount) AS loaded,
        min(batch_dt) FILTER (loaded) OVER (PARTITION BY trans_id) AS first_dt
    FROM checked_transactions
)
SELECT
    batch_dt, count(*) AS delivered_rows, count(*) FILTER (loaded) AS loaded_rows,
    count(*) FILTER (NOT loaded) AS quarantined_rows,
    coalesce(sum(any_amt) FILTER (loaded), 0)::DECIMAL(20, 2) AS total_amt,
    count(*) FILTER (loaded AND trans_date::DATE < batch_dt) AS late_rows,
    count(*) FILTER (loaded AND trans_date::DATE > batch_dt) AS early_rows,
    count(*) FILTER (loaded AND trans_date IS NULL) AS undated_rows,
    count(DISTINCT trans_id) FILTER (loaded AND batch_dt = first_dt) AS new_ids,
    count(trans_id) FILTER (loaded) - new_ids AS resent_rows
FROM delivered
GROUP BY batch_dt
