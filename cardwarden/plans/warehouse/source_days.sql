-- The days of each audited source, with the day before each.
-- uses: source_rows
SELECT *, lag(batch_dt) OVER (PARTITION BY source_table ORDER BY batch_dt) AS previous_dt
FROM (SELECT DISTINCT source_table, batch_dt FROM source_rows)
