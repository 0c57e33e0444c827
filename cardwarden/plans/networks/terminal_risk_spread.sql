-- uses: transaction_fact_load, rule_amount
WITH RECURSIVE uses AS (
    SELECT DISTINCT ['CARD', card_num] AS card, ['TERMINAL', terminal] AS place
    FROM transaction_fact_load
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), links (node, neighbour) AS (
    SELECT card, place FROM uses UNION ALL SELECT place, card FROM uses
), nodes AS (
    SELECT node, degree, CASE WHEN is_seed THEN 1 / count_if(is_seed) OVER () ELSE 0 END AS base
    FROM (
        SELECT node, count(*) AS degree,
            node[1] = 'CARD' AND node[2] IN (SELECT card_num FROM rule_amount) AS is_seed
        FROM links
        GROUP BY node
    )
), scores AS (
    SELECT 0 AS step, node, degree, base AS score FROM nodes
    UNION ALL
    SELECT step + 1, n.node, n.degree, 0.15 * base + 0.85 * sum(s.score / s.degree)
    FROM nodes AS n JOIN links USING (node) JOIN scores AS s ON s.node = neighbour
    WHERE step < 10
    GROUP BY step, n.node, n.degree, base
)
SELECT node[1] AS node_type, node[2] AS node_id, degree, score FROM scores WHERE step = 10
