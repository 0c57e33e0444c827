-- uses: facts_with_holders, located_facts
-- uses: card_history, account_history, client_history, terminal_history
WITH links (batch_dt, link, value, flag, known) AS (
    SELECT batch_dt, 'CARD', card_num, card_flg,
        card_num IN (SELECT rtrim(card_num, ' ') FROM card_history)
    FROM facts_with_holders
    UNION ALL
    SELECT batch_dt, 'ACCOUNT', account_num, account_flg,
        account_num IN (SELECT account_num FROM account_history)
    FROM facts_with_holders WHERE card_flg IS NOT NULL
    UNION ALL
    SELECT batch_dt, 'CLIENT', client, client_flg, client IN (SELECT client_id FROM client_history)
    FROM facts_with_holders WHERE account_flg IS NOT NULL
    UNION ALL
    SELECT batch_dt, 'TERMINAL', terminal, terminal_flg,
        terminal IN (SELECT terminal_id FROM terminal_history)
    FROM located_facts
)
SELECT
    batch_dt, link,
    CASE WHEN value IS NULL THEN 'NO_KEY' WHEN NOT known THEN 'UNKNOWN'
        WHEN flag IS NULL THEN 'NO_VERSION' WHEN flag = 'Y' THEN 'DELETED' ELSE 'OK' END AS status,
    count(*) AS txn_count, count(DISTINCT value) AS key_count
FROM links
GROUP BY ALL
