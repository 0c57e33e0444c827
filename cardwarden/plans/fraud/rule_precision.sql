-- uses: judged_facts, confirmed_frauds
SELECT
    code AS event_type, count(*) FILTER (hit) AS hit_count,
    count(*) FILTER (hit AND confirmed) AS confirmed_hits,
    confirmed_hits / nullif(hit_count, 0) AS precision_rate,
    confirmed_hits / nullif(count(*) FILTER (confirmed), 0) AS recall_rate
FROM (
    SELECT
        unnest(['PASSPORT', 'CONTRACT', 'CITY', 'AMOUNT', 'ANY']) AS code,
        unnest([passport_hit, contract_hit, city_hit, amount_hit, event_type IS NOT NULL]) AS hit,
        trans_id IN (FROM confirmed_frauds) AS confirmed
    FROM judged_facts
)
GROUP BY code
