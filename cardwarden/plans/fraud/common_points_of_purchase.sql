-- uses: transaction_fact_load, confirmed_frauds
WITH uses AS (
    SELECT *,
        min(trans_date) FILTER (trans_id IN (FROM confirmed_frauds)) OVER (PARTITION BY card_num)
            AS defrauded_dt
    FROM transaction_fact_load
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
), terminals AS (
    SELECT
        terminal, count(DISTINCT card_num) AS card_count,
        count(DISTINCT card_num) FILTER (trans_date < defrauded_dt) AS victim_count
    FROM uses
    WHERE terminal IS NOT NULL
    GROUP BY terminal
), expected AS (
    SELECT *, card_count * (sum(victim_count) OVER () / sum(card_count) OVER ()) AS expected_victims
    FROM terminals
)
SELECT *, (victim_count - expected_victims) / sqrt(expected_victims) AS excess
FROM expected
WHERE victim_count > 0
