-- uses: card_history, account_history, client_history
SELECT
    rtrim(card_num, ' ') AS card_num, c.effective_from AS card_since, c.account_num, valid_to,
    client, passport_num, passport_valid_to, phone
FROM card_history AS c
LEFT JOIN account_history AS a
    ON a.account_num = c.account_num AND a.effective_to = '5999-12-31' AND a.deleted_flg = 'N'
LEFT JOIN client_history AS p
    ON p.client_id = a.client AND p.effective_to = '5999-12-31' AND p.deleted_flg = 'N'
WHERE c.effective_to = '5999-12-31' AND c.deleted_flg = 'N'
