-- uses: judged_facts, published_facts
SELECT
    trans_id, trans_date, card_num, batch_dt, p.event_type AS published_type,
    j.event_type AS restated_type
FROM judged_facts AS j
LEFT JOIN published_facts AS p USING (fact)
WHERE p.event_type IS DISTINCT FROM j.event_type
