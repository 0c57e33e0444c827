-- uses: holder_flags
SELECT trans_id, trans_date, card_num, passport, blacklisted, expired
FROM holder_flags
WHERE blacklisted OR expired
