-- The recursion carries every version from the day that made it through all later days.
-- uses: source_rows, source_days
WITH RECURSIVE versions AS (
    SELECT source_table, source_key, batch_dt, change_dt AS effective_from,
        TIMESTAMP '5999-12-31' AS effective_to, 'N' AS deleted_flg
    FROM source_rows
    WHERE extracted
    UNION ALL
    SELECT v.source_table, v.source_key, d.batch_dt, unnest(
        CASE
            WHEN effective_to = '5999-12-31' AND extracted AND effective_from < update_dt
                THEN [{since: effective_from, until: update_dt - INTERVAL 1 DAY, flag: deleted_flg}]
            WHEN effective_to = '5999-12-31' AND deleted_flg = 'N' AND r.source_key IS NULL THEN [
                {since: effective_from, until: d.batch_dt + INTERVAL 1 DAY, flag: 'N'},
                {since: d.batch_dt::TIMESTAMP, until: effective_to, flag: 'Y'}
            ]
            ELSE [{since: effective_from, until: effective_to, flag: deleted_flg}]
        END, recursive := true)
    FROM versions AS v
    JOIN source_days AS d ON d.source_table = v.source_table AND d.previous_dt = v.batch_dt
    LEFT JOIN source_rows AS r
        ON r.source_table = v.source_table AND r.source_key = v.source_key
        AND r.batch_dt = d.batch_dt
)
SELECT
    source_table, source_key, strftime(effective_from, '%Y-%m-%d %H:%M:%S') AS effective_from,
    strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to, deleted_flg
FROM versions
QUALIFY batch_dt = max(batch_dt) OVER (PARTITION BY source_table)
