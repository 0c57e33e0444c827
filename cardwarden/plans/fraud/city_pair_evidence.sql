-- uses: located_facts, city_pairs
SELECT
    trans_id, trans_date, card_num, city, count(*) AS partner_count,
    count(DISTINCT partner_city) AS partner_cities, min(partner_dt) AS earliest_partner_dt,
    max(partner_dt) AS latest_partner_dt,
    first(partner_city ORDER BY partner_dt DESC, partner_city) AS latest_partner_city
FROM located_facts
JOIN city_pairs USING (fact, card_num)
WHERE span < 3600
GROUP BY fact, trans_id, trans_date, card_num, city
