-- Of the triples that began last, the one with the largest amounts and then the latest second step.
-- uses: numbered_facts, amount_triples
SELECT
    trans_id, trans_date, card_num, amt, first_dt, span AS span_seconds, first_amt, second_dt,
    second_amt
FROM numbered_facts
JOIN amount_triples USING (fact, card_num)
WHERE span < 1200
QUALIFY row_number() OVER (
    PARTITION BY fact ORDER BY first_dt DESC, second_amt DESC, second_dt DESC, first_amt DESC
) = 1
