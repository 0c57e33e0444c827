WITH stored AS (
    SELECT 'stored_card_hist' AS history_table, card_num AS history_key,
        effective_from, effective_to
    FROM stored_card_hist
    UNION ALL
    SELECT 'stored_terminal_hist', terminal_id, effective_from, effective_to
    FROM stored_terminal_hist
), followed AS (
    SELECT *, (
        SELECT min(effective_from) FROM stored
        WHERE history_table = s.history_table AND history_key = s.history_key
            AND effective_from > s.effective_from
    ) AS next_from
    FROM stored AS s
    WHERE history_key IS NOT NULL
)
SELECT
    history_table, history_key, count(*) AS version_rows,
    count(*) FILTER (effective_to = '5999-12-31') AS open_rows,
    count(*) FILTER (effective_to < effective_from) AS reversed_rows,
    count(*) - count(DISTINCT effective_from) AS repeated_starts,
    count(*) FILTER (effective_to > next_from) AS overlapping_rows
FROM followed
GROUP BY history_table, history_key
HAVING open_rows <> 1 OR reversed_rows > 0 OR repeated_starts > 0 OR overlapping_rows > 0
