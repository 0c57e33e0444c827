-- uses: city_pairs, amount_triples
WITH limits AS (
    SELECT 'CITY' AS event_type, unnest([15, 30, 60, 120]) AS limit_minutes
    UNION ALL SELECT 'AMOUNT', unnest([5, 10, 20, 40])
), patterns AS (
    SELECT 'CITY' AS kind, fact, card_num, span FROM city_pairs
    UNION ALL SELECT 'AMOUNT', fact, card_num, span FROM amount_triples
)
SELECT
    event_type, limit_minutes, count(DISTINCT fact) AS hit_count,
    count(DISTINCT card_num) AS card_count
FROM limits
LEFT JOIN patterns ON kind = event_type AND span < 60 * limit_minutes
GROUP BY ALL
