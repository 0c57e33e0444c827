-- The legacy report with rule codes. Patterns are searched in everything loaded by each run.
-- uses: numbered_facts, histories_by_run, terminal_history, blacklist_fact_load, amount_triples
WITH placed AS (
    SELECT DISTINCT
        card_num, trans_date, terminal_city, greatest(batch_dt, effective_from::DATE) AS known_dt
    FROM numbered_facts
    JOIN terminal_history ON terminal_id = terminal
), pairs AS (
    SELECT DISTINCT a.trans_date AS first_dt, greatest(a.known_dt, b.known_dt) AS known_dt
    FROM placed AS a JOIN placed AS b USING (card_num)
    WHERE a.terminal_city <> b.terminal_city
        AND a.trans_date < b.trans_date AND b.trans_date < a.trans_date + INTERVAL 1 HOUR
), runs AS (
    SELECT
        run_dt, (SELECT max(first_dt) FROM pairs WHERE known_dt <= run_dt) AS city_dt,
        (SELECT max(first_dt) FROM amount_triples WHERE span < 1200 AND known_dt <= run_dt)
            AS amount_dt
    FROM (SELECT DISTINCT batch_dt AS run_dt FROM terminal_drops)
), labelled AS (
    SELECT
        trans_date AS event_dt, p.passport_num AS passport, coalesce(p.fio, '  ') AS fio, p.phone,
        CASE
            WHEN p.passport_valid_to < r.run_dt OR p.passport_valid_to IS NOT NULL AND EXISTS (
                FROM blacklist_fact_load AS b
                WHERE b.passport_num = p.passport_num AND b.batch_dt <= r.run_dt
            ) THEN 'PASSPORT'
            WHEN a.valid_to < r.run_dt THEN 'CONTRACT'
            WHEN trans_date = city_dt THEN 'CITY'
            WHEN trans_date = amount_dt THEN 'AMOUNT'
        END AS event_type,
        r.run_dt + 1 AS report_dt
    FROM runs AS r
    JOIN numbered_facts AS f ON f.batch_dt <= r.run_dt AND trans_date > r.run_dt
    LEFT JOIN (FROM histories_by_run WHERE source_table = 'card_source') AS c
        ON c.run_dt = r.run_dt AND c.key = f.card_num
    LEFT JOIN (FROM histories_by_run WHERE source_table = 'account_source') AS a
        ON a.run_dt = r.run_dt AND a.key = c.account_num
    LEFT JOIN (FROM histories_by_run WHERE source_table = 'client_source') AS p
        ON p.run_dt = r.run_dt AND p.key = a.client
)
SELECT * FROM labelled WHERE event_type IS NOT NULL
