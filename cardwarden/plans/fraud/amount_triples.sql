-- Every reject, reject and success at falling amounts within forty minutes; fact is the success.
-- uses: numbered_facts
SELECT
    c.fact, c.card_num, a.trans_date AS first_dt, a.amt AS first_amt, b.trans_date AS second_dt,
    b.amt AS second_amt, date_diff('second', a.trans_date, c.trans_date) AS span,
    greatest(a.batch_dt, b.batch_dt, c.batch_dt) AS known_dt
FROM numbered_facts AS a
JOIN numbered_facts AS b USING (card_num)
JOIN numbered_facts AS c USING (card_num)
WHERE a.oper_result = 'REJECT' AND b.oper_result = 'REJECT' AND c.oper_result = 'SUCCESS'
    AND a.amt > b.amt AND b.amt > c.amt
    AND a.trans_date < b.trans_date AND b.trans_date < c.trans_date
    AND c.trans_date < a.trans_date + INTERVAL 40 MINUTE
