-- uses: literal_hits, rule_labels
SELECT event_dt, passport, fio, phone, wording AS event_type, report_dt
FROM literal_hits
JOIN rule_labels USING (event_type)
