-- uses: facts_with_holders
SELECT
    trans_id, trans_date, card_num, account_num, valid_to, client, passport, passport_valid_to,
    fio, phone
FROM facts_with_holders
