-- uses: facts_with_holders, blacklist_fact_load
SELECT
    passport_num, listed_dt, count(DISTINCT client) AS client_count,
    count(DISTINCT card_num) AS card_count, count(*) FILTER (trans_date < listed_dt) AS txns_before,
    count(*) FILTER (trans_date >= listed_dt) AS txns_since,
    coalesce(sum(amt) FILTER (trans_date >= listed_dt AND oper_result = 'SUCCESS'), 0)
        ::DECIMAL(20, 2) AS success_amt_since
FROM facts_with_holders
JOIN (SELECT passport_num, min(entry_dt) AS listed_dt FROM blacklist_fact_load GROUP BY ALL)
    ON passport_num = passport
GROUP BY ALL
