-- uses: terminal_days
SELECT
    terminal_id, unnest(coalesce(new, old)), batch_dt::TIMESTAMP AS effective_from,
    lead(batch_dt::TIMESTAMP, 1, TIMESTAMP '5999-12-31')
        OVER (PARTITION BY terminal_id ORDER BY batch_dt) AS effective_to,
    CASE WHEN new IS NULL THEN 'Y' ELSE 'N' END AS deleted_flg
FROM terminal_days
