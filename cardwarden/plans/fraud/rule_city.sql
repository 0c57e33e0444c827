-- uses: located_facts, city_pairs
SELECT trans_id, trans_date, card_num, terminal, city
FROM located_facts
WHERE fact IN (SELECT fact FROM city_pairs WHERE span < 3600)
