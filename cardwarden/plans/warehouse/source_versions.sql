-- Every version ever made: on made_dt, from the source row of row_dt. The recursion follows each
-- key's latest-starting version from day to day.
-- uses: source_rows, source_days
WITH RECURSIVE latest AS (
    SELECT DISTINCT source_table, source_key, NULL::DATE AS batch_dt,
        NULL::STRUCT(effective_from TIMESTAMP, deleted_flg VARCHAR, row_dt DATE, made_dt DATE) AS v
    FROM source_rows
    UNION ALL
    SELECT l.source_table, l.source_key, d.batch_dt,
        CASE
            WHEN r.extracted AND (v IS NULL OR r.change_dt >= v.effective_from) THEN {
                effective_from: r.change_dt, deleted_flg: 'N',
                row_dt: d.batch_dt, made_dt: d.batch_dt
            }
            WHEN r.source_key IS NULL AND v.deleted_flg = 'N' THEN {
                effective_from: greatest(v.effective_from, d.batch_dt::TIMESTAMP), deleted_flg: 'Y',
                row_dt: v.row_dt, made_dt: d.batch_dt
            }
            ELSE v
        END
    FROM latest AS l
    JOIN source_days AS d
        ON d.source_table = l.source_table AND d.previous_dt IS NOT DISTINCT FROM l.batch_dt
    LEFT JOIN source_rows AS r
        ON r.source_table = l.source_table AND r.source_key = l.source_key
        AND r.batch_dt = d.batch_dt
)
SELECT source_table, source_key, unnest(v) FROM latest WHERE v.deleted_flg = 'Y'
UNION
SELECT source_table, source_key, change_dt, 'N', batch_dt, batch_dt FROM source_rows WHERE extracted
