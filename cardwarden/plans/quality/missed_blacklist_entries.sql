-- uses: blacklist_fact_load
SELECT
    passport_num, min(batch_dt) AS first_batch_dt, min(entry_dt) AS entry_dt,
    count(DISTINCT batch_dt) AS days_listed,
    (
        SELECT count(*) FROM client_source AS c
        WHERE c.passport_num = listed.passport_num
            AND c.batch_dt = (SELECT max(batch_dt) FROM client_source)
    ) AS client_count
FROM blacklist_drops AS listed
ANTI JOIN blacklist_fact_load USING (passport_num)
WHERE passport_num <> ''
GROUP BY listed.passport_num
