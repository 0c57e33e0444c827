-- uses: daily_warehouse_run, literal_hits
SELECT
    report_dt, event_type, count(*) FILTER (side = 'default') AS default_rows,
    count(*) FILTER (side = 'literal') AS literal_rows,
    count(*) FILTER (side = 'both') AS shared_rows
FROM (
    SELECT *, 'default' AS side FROM daily_warehouse_run
    UNION ALL SELECT *, 'literal' FROM literal_hits
    UNION ALL SELECT *, 'both' FROM (FROM daily_warehouse_run INTERSECT ALL FROM literal_hits)
)
GROUP BY ALL
