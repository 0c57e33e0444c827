-- uses: source_rows, source_days
SELECT
    source_table, source_key, batch_dt, change_dt, mark_dt,
    CASE WHEN change_dt IS NULL THEN 'NO_TIME' WHEN change_dt = mark_dt THEN 'AT_MARK'
        ELSE 'BEFORE_MARK' END AS reason
FROM source_rows AS today
JOIN source_days USING (source_table, batch_dt)
WHERE NOT extracted AND NOT EXISTS (
    FROM source_rows AS earlier
    WHERE earlier.source_table = today.source_table AND earlier.source_key = today.source_key
        AND earlier.batch_dt = previous_dt
        AND earlier.attributes IS NOT DISTINCT FROM today.attributes
)
