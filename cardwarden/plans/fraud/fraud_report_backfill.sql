-- uses: judged_facts
SELECT
    trans_id, card_num, trans_date AS event_dt, passport, fio, phone, event_type,
    trans_date::DATE + 1 AS report_dt
FROM judged_facts
WHERE event_type IS NOT NULL
