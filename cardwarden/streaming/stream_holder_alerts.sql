-- uses: holder_flags
SELECT
    trans_id, card_num, trans_date AS event_dt, passport, fio, phone,
    CASE WHEN blacklisted OR expired THEN 'PASSPORT' ELSE 'CONTRACT' END AS event_type
FROM holder_flags
WHERE blacklisted OR expired OR lapsed
