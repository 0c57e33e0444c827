-- uses: transaction_fact_load
WITH variants AS (
    SELECT *, count(*) OVER (PARTITION BY trans_id) AS variants,
        row_number() OVER (
            PARTITION BY trans_id
            ORDER BY batch_dt, trans_date NULLS FIRST, amt NULLS FIRST, oper_result NULLS FIRST,
                card_num NULLS FIRST, oper_type NULLS FIRST, terminal NULLS FIRST
        ) AS position
    FROM (
        SELECT * EXCLUDE (batch_dt), min(batch_dt) AS batch_dt
        FROM transaction_fact_load
        GROUP BY ALL
    )
)
SELECT
    trans_id, b.variants, a.batch_dt AS first_batch_dt, b.batch_dt AS corrected_batch_dt,
    concat_ws(',',
        if(a.trans_date IS DISTINCT FROM b.trans_date, 'trans_date', NULL),
        if(a.card_num IS DISTINCT FROM b.card_num, 'card_num', NULL),
        if(a.oper_type IS DISTINCT FROM b.oper_type, 'oper_type', NULL),
        if(a.amt IS DISTINCT FROM b.amt, 'amt', NULL),
        if(a.oper_result IS DISTINCT FROM b.oper_result, 'oper_result', NULL),
        if(a.terminal IS DISTINCT FROM b.terminal, 'terminal', NULL)
    ) AS changed_columns,
    b.amt - a.amt AS amt_change
FROM variants AS a
JOIN variants AS b USING (trans_id)
WHERE a.position = 1 AND b.position = b.variants AND b.variants > 1
