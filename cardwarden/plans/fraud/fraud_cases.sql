-- uses: judged_facts
WITH hits AS (
    SELECT *,
        trans_date - lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date)
            >= INTERVAL 1 HOUR AS after_pause
    FROM judged_facts
    WHERE event_type IS NOT NULL
)
SELECT
    card_num, min(trans_date) AS opened_dt, max(trans_date) AS closed_dt, count(*) AS hit_count,
    concat_ws(',',
        min(event_type) FILTER (event_type = 'PASSPORT'),
        min(event_type) FILTER (event_type = 'CONTRACT'),
        min(event_type) FILTER (event_type = 'CITY'),
        min(event_type) FILTER (event_type = 'AMOUNT')
    ) AS event_types,
    sum(turnover)::DECIMAL(20, 2) AS success_amt
FROM (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY card_num ORDER BY trans_date) AS pauses
    FROM hits
)
GROUP BY card_num, pauses
