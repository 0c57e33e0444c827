-- A cell with empty text reads as an empty cell.
-- uses: fraud_report_export
SELECT * REPLACE (nullif(passport, '') AS passport, nullif(phone, '') AS phone)
FROM fraud_report_export
