-- The state is looked up at every instant at which anything that the card ever led to changed.
-- uses: card_history, account_history, client_history
WITH instants AS (
    SELECT DISTINCT card_num,
        unnest([c.effective_from, a.effective_from, p.effective_from]) AS instant
    FROM card_history AS c
    LEFT JOIN account_history AS a USING (account_num)
    LEFT JOIN client_history AS p ON p.client_id = a.client
), changes AS (
    SELECT i.card_num, instant, c.deleted_flg, c.account_num, client, passport_num,
        [c.deleted_flg, c.account_num, client, passport_num] AS state
    FROM instants AS i
    JOIN card_history AS c
        ON c.card_num = i.card_num AND c.effective_from <= instant AND instant < c.effective_to
    LEFT JOIN account_history AS a ON a.account_num = c.account_num AND a.deleted_flg = 'N'
        AND a.effective_from <= instant AND instant < a.effective_to
    LEFT JOIN client_history AS p ON p.client_id = a.client AND p.deleted_flg = 'N'
        AND p.effective_from <= instant AND instant < p.effective_to
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY i.card_num ORDER BY instant)
)
SELECT
    rtrim(card_num, ' ') AS card_num, strftime(instant, '%Y-%m-%d %H:%M:%S') AS period_from,
    lead(period_from, 1, '5999-12-31 00:00:00') OVER (PARTITION BY card_num ORDER BY instant)
        AS period_to,
    account_num, client, passport_num
FROM changes
QUALIFY deleted_flg = 'N'
