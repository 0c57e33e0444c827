-- uses: client_links
WITH RECURSIVE reached (client_id, hops, nearest_listed) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, 0, client_id
    FROM client_source
    WHERE passport_num <> '' AND passport_num IN (SELECT passport_num FROM blacklist_drops)
    UNION ALL
    SELECT other_id, min(hops) + 1, min(nearest_listed)
    FROM reached JOIN client_links USING (client_id)
    WHERE other_id NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT * FROM reached
