-- uses: judged_facts
SELECT
    passport_hit, contract_hit, city_hit, amount_hit, event_type, count(*) AS txn_count,
    count(DISTINCT card_num) AS card_count
FROM judged_facts
GROUP BY ALL
