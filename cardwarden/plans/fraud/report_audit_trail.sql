-- uses: published_evidence, published_facts
SELECT
    event_dt, event_type, report_dt, trans_id, card_num, terminal, batch_dt,
    concat_ws(
        ',', if(expired OR listed_dt <= run_dt, 'PASSPORT', NULL), if(lapsed, 'CONTRACT', NULL),
        if(moved, 'CITY', NULL), if(guessed, 'AMOUNT', NULL)
    ) AS rules_held,
    account_num, client, card_from, account_from, client_from, terminal_from, listed_dt
FROM published_facts JOIN published_evidence USING (fact)
WHERE event_type IS NOT NULL
