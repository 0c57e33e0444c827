-- uses: judged_facts
SELECT
    CASE WHEN grouping(txn_day) = 1 THEN 'ALL' WHEN grouping(city) = 1 THEN 'DAY' ELSE 'CITY' END
        AS grain,
    txn_day, city, count(*) AS txn_count, count(event_type) AS hit_count,
    coalesce(sum(turnover), 0)::DECIMAL(20, 2) AS success_amt,
    coalesce(sum(turnover) FILTER (event_type IS NOT NULL), 0)::DECIMAL(20, 2) AS hit_success_amt,
    count(event_type) / count(*) AS hit_rate
FROM (SELECT *, trans_date::DATE AS txn_day FROM judged_facts WHERE trans_date IS NOT NULL)
GROUP BY ROLLUP (txn_day, city)
