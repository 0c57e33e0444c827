-- uses: judged_facts
SELECT
    city,
    row_number() OVER (PARTITION BY city ORDER BY hit_count DESC, txn_count, terminal)::INTEGER
        AS city_rank,
    terminal, txn_count, hit_count, hit_cards
FROM (
    SELECT
        city, terminal, count(*) AS txn_count, count(event_type) AS hit_count,
        count(DISTINCT card_num) FILTER (event_type IS NOT NULL) AS hit_cards
    FROM judged_facts
    WHERE city IS NOT NULL
    GROUP BY ALL
)
WHERE hit_count > 0
QUALIFY city_rank <= 10
