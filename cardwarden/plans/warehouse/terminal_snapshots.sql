-- One cleaned row per terminal and day.
SELECT *
FROM (
    SELECT
        terminal_id, nullif(terminal_type, '') AS terminal_type,
        nullif(terminal_city, '') AS terminal_city,
        nullif(terminal_address, '') AS terminal_address, batch_dt
    FROM terminal_drops
    WHERE terminal_id <> ''
)
QUALIFY row_number() OVER (
    PARTITION BY terminal_id, batch_dt
    ORDER BY terminal_address DESC NULLS LAST, terminal_city DESC NULLS LAST,
        terminal_type DESC NULLS LAST
) = 1
