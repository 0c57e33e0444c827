-- Every two uses of a card in different cities up to two hours apart; fact is the later one.
-- uses: located_facts
SELECT
    b.fact, b.card_num, a.trans_date AS partner_dt, a.city AS partner_city,
    date_diff('second', a.trans_date, b.trans_date) AS span
FROM located_facts AS a
JOIN located_facts AS b USING (card_num)
WHERE a.city <> b.city
    AND a.trans_date < b.trans_date AND b.trans_date < a.trans_date + INTERVAL 2 HOUR
