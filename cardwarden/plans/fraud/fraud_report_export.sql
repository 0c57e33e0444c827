-- uses: daily_warehouse_run, rule_labels
SELECT event_dt, passport, fio, phone, wording AS event_type, report_dt
FROM daily_warehouse_run
JOIN rule_labels USING (event_type)
