-- uses: fraud_report_backfill
WITH runs AS (
    SELECT *, report_dt - dense_rank() OVER (PARTITION BY passport ORDER BY report_dt)::INT AS run
    FROM fraud_report_backfill
    WHERE passport IS NOT NULL
)
SELECT
    passport, count(*) AS hit_count, count(DISTINCT report_dt) AS report_days,
    count(DISTINCT card_num) AS card_count, count(DISTINCT event_type) AS rule_count,
    min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt, max(streak) AS longest_streak
FROM (SELECT *, count(DISTINCT report_dt) OVER (PARTITION BY passport, run) AS streak FROM runs)
GROUP BY passport
HAVING report_days >= 2
