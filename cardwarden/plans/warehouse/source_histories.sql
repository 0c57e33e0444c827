-- The validity of the versions that remain after the last day.
-- uses: source_versions
SELECT
    source_table, source_key, row_dt, effective_from,
    lead(effective_from, 1, TIMESTAMP '5999-12-31')
        OVER (PARTITION BY source_table, source_key ORDER BY effective_from) AS effective_to,
    deleted_flg
FROM (
    SELECT * FROM source_versions
    QUALIFY made_dt = max(made_dt) OVER (PARTITION BY source_table, source_key, effective_from)
)
