-- uses: client_history, facts_with_holders
WITH changes AS (
    SELECT
        client_id, b.effective_from AS changed_dt,
        concat_ws(',',
            if(a.passport_num IS DISTINCT FROM b.passport_num, 'passport_num', NULL),
            if(a.phone IS DISTINCT FROM b.phone, 'phone', NULL)
        ) AS changed_columns
    FROM client_history AS a
    JOIN client_history AS b USING (client_id)
    WHERE a.effective_to = b.effective_from AND changed_columns <> ''
), spent AS (
    SELECT *, if(oper_result = 'SUCCESS', amt, NULL) AS success_amt
    FROM facts_with_holders
    JOIN changes ON client_id = client
        AND changed_dt <= trans_date AND trans_date < changed_dt + INTERVAL 24 HOUR
    QUALIFY changed_dt = max(changed_dt) OVER (PARTITION BY fact)
)
SELECT
    client, changed_dt, changed_columns, min(trans_date) AS first_use_dt,
    count(DISTINCT card_num) AS card_count, count(*) AS txn_count,
    coalesce(sum(success_amt) FILTER (oper_type = 'PAYMENT'), 0)::DECIMAL(20, 2) AS paid_amt,
    coalesce(sum(success_amt) FILTER (oper_type = 'WITHDRAW'), 0)::DECIMAL(20, 2) AS withdrawn_amt
FROM spent
GROUP BY ALL
