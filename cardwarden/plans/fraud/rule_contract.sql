-- uses: facts_with_holders
SELECT
    trans_id, trans_date, card_num, account_num, valid_to,
    (trans_date::DATE - valid_to)::INTEGER AS days_lapsed
FROM facts_with_holders
WHERE valid_to < trans_date::DATE
