-- Each fact that a daily run judged, with the label that it got from what was loaded by then.
-- uses: published_evidence
SELECT
    fact, trans_date AS event_dt, passport, fio, phone,
    CASE
        WHEN expired OR listed_dt <= run_dt THEN 'PASSPORT'
        WHEN lapsed THEN 'CONTRACT'
        WHEN moved THEN 'CITY'
        WHEN guessed THEN 'AMOUNT'
    END AS event_type,
    run_dt + 1 AS report_dt
FROM published_evidence
