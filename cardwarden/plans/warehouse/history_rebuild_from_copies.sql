WITH days AS (
    SELECT batch_dt, lead(batch_dt) OVER (ORDER BY batch_dt) AS next_dt
    FROM (SELECT DISTINCT batch_dt FROM account_source)
), today AS (
    SELECT account, valid_to, client, batch_dt FROM account_source
), yesterday AS (
    SELECT account, valid_to, client, next_dt AS batch_dt
    FROM account_source JOIN days USING (batch_dt)
    WHERE next_dt IS NOT NULL
), versions AS (
    SELECT *, 'N' AS deleted_flg FROM (FROM today EXCEPT FROM yesterday)
    UNION ALL
    SELECT *, 'Y' FROM yesterday ANTI JOIN today USING (account, batch_dt)
)
SELECT
    account AS account_num, valid_to, client, batch_dt || ' 00:00:00' AS effective_from,
    lead(batch_dt, 1, DATE '5999-12-31') OVER (PARTITION BY account ORDER BY batch_dt)
        || ' 00:00:00' AS effective_to,
    deleted_flg
FROM versions
