-- Every terminal on every day on which it differs from the day before.
-- uses: terminal_snapshots
WITH grid AS (
    SELECT
        terminal_id, batch_dt,
        CASE WHEN listed THEN struct_pack(terminal_type, terminal_city, terminal_address) END AS new
    FROM (SELECT DISTINCT terminal_id, unnest((SELECT list(DISTINCT batch_dt) FROM terminal_drops))
          AS batch_dt FROM terminal_snapshots)
    LEFT JOIN (SELECT *, true AS listed FROM terminal_snapshots) USING (terminal_id, batch_dt)
)
SELECT *, lag(new) OVER by_day AS old, count(new) OVER by_day AS days_listed
FROM grid
WINDOW by_day AS (PARTITION BY terminal_id ORDER BY batch_dt)
QUALIFY new IS DISTINCT FROM old
