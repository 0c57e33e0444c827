-- uses: client_links
WITH RECURSIVE reached (origin, client_id) AS (
    SELECT client_id, client_id FROM client_source
    UNION
    SELECT origin, other_id FROM reached JOIN client_links USING (client_id)
)
SELECT origin AS client_id, min(client_id) AS group_id, count(*) AS group_size
FROM reached
GROUP BY origin
