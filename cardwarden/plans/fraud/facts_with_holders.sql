-- uses: numbered_facts, card_history, account_history, client_history
SELECT
    f.*, c.account_num, valid_to, client, passport_num AS passport, passport_valid_to,
    concat(last_name, ' ', first_name, ' ', patronymic) AS fio, phone,
    c.deleted_flg AS card_flg, a.deleted_flg AS account_flg, p.deleted_flg AS client_flg
FROM numbered_facts AS f
LEFT JOIN card_history AS c ON rtrim(c.card_num, ' ') = f.card_num
    AND c.effective_from <= trans_date AND trans_date < c.effective_to
LEFT JOIN account_history AS a ON a.account_num = c.account_num
    AND a.effective_from <= trans_date AND trans_date < a.effective_to
LEFT JOIN client_history AS p ON p.client_id = a.client
    AND p.effective_from <= trans_date AND trans_date < p.effective_to
