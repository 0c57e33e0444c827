-- uses: holder_flags, located_facts, city_pairs, amount_triples
SELECT
    *,
    CASE WHEN passport_hit THEN 'PASSPORT' WHEN contract_hit THEN 'CONTRACT'
        WHEN city_hit THEN 'CITY' WHEN amount_hit THEN 'AMOUNT' END AS event_type
FROM (
    SELECT
        h.*, city, blacklisted OR expired AS passport_hit, lapsed AS contract_hit,
        fact IN (SELECT fact FROM city_pairs WHERE span < 3600) AS city_hit,
        fact IN (SELECT fact FROM amount_triples WHERE span < 1200) AS amount_hit,
        CASE WHEN h.oper_result = 'SUCCESS' THEN coalesce(h.amt, 0) ELSE 0 END AS turnover
    FROM holder_flags AS h
    JOIN located_facts USING (fact)
)
