-- uses: source_rows, source_days
SELECT
    source_table, source_key, batch_dt,
    CASE WHEN update_dt IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change_type, change_dt
FROM source_rows
WHERE extracted
UNION ALL
SELECT *, 'DELETE', batch_dt::TIMESTAMP
FROM (
    SELECT r.source_table, source_key, d.batch_dt
    FROM source_rows AS r
    JOIN source_days AS d ON d.source_table = r.source_table AND d.previous_dt = r.batch_dt
    EXCEPT
    SELECT source_table, source_key, batch_dt FROM source_rows
)
