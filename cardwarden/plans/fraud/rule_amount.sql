-- uses: numbered_facts, amount_triples
SELECT trans_id, trans_date, card_num, amt
FROM numbered_facts
WHERE fact IN (SELECT fact FROM amount_triples WHERE span < 1200)
