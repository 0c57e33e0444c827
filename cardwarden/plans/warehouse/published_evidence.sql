-- Each fact that a daily run judged, with the versions and rules that held by then.
-- uses: numbered_facts, run_days, histories_by_run, terminal_history, blacklist_fact_load
WITH loaded AS (
    SELECT run_dt, f.*, terminal_city AS city, effective_from AS terminal_from
    FROM numbered_facts AS f
    JOIN run_days ON f.batch_dt <= run_dt
    LEFT JOIN terminal_history
        ON terminal_id = terminal AND effective_from <= trans_date AND trans_date < effective_to
), todays AS (
    SELECT * FROM loaded WHERE trans_date::DATE = run_dt
), moved AS (
    SELECT b.fact
    FROM loaded AS a JOIN todays AS b USING (run_dt, card_num)
    WHERE a.city <> b.city
        AND a.trans_date < b.trans_date AND b.trans_date < a.trans_date + INTERVAL 1 HOUR
), guessed AS (
    SELECT c.fact
    FROM loaded AS a
    JOIN loaded AS b USING (run_dt, card_num)
    JOIN todays AS c USING (run_dt, card_num)
    WHERE a.oper_result = 'REJECT' AND b.oper_result = 'REJECT' AND c.oper_result = 'SUCCESS'
        AND a.amt > b.amt AND b.amt > c.amt
        AND a.trans_date < b.trans_date AND b.trans_date < c.trans_date
        AND c.trans_date < a.trans_date + INTERVAL 20 MINUTE
)
SELECT
    f.*, c.account_num, a.client, p.passport_num AS passport, coalesce(p.fio, '  ') AS fio, p.phone,
    c.effective_from AS card_from, a.effective_from AS account_from,
    p.effective_from AS client_from,
    (
        SELECT min(entry_dt) FROM blacklist_fact_load AS b
        WHERE b.passport_num = p.passport_num AND b.batch_dt <= f.run_dt
    ) AS listed_dt,
    p.passport_valid_to < f.run_dt AS expired, a.valid_to < f.run_dt AS lapsed,
    fact IN (FROM moved) AS moved, fact IN (FROM guessed) AS guessed
FROM todays AS f
LEFT JOIN (FROM histories_by_run WHERE source_table = 'card_source') AS c
    ON c.run_dt = f.run_dt AND c.key = f.card_num
    AND c.effective_from <= trans_date AND trans_date < c.effective_to
LEFT JOIN (FROM histories_by_run WHERE source_table = 'account_source') AS a
    ON a.run_dt = f.run_dt AND a.key = c.account_num
    AND a.effective_from <= trans_date AND trans_date < a.effective_to
LEFT JOIN (FROM histories_by_run WHERE source_table = 'client_source') AS p
    ON p.run_dt = f.run_dt AND p.key = a.client
    AND p.effective_from <= trans_date AND trans_date < p.effective_to
