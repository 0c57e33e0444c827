-- uses: facts_with_holders, blacklist_fact_load
SELECT
    *,
    EXISTS (
        FROM blacklist_fact_load WHERE passport_num = passport AND entry_dt <= trans_date::DATE
    ) AS blacklisted,
    coalesce(passport_valid_to < trans_date::DATE, false) AS expired,
    coalesce(valid_to < trans_date::DATE, false) AS lapsed
FROM facts_with_holders
