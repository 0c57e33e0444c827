-- Every two clients that have had the same passport or the same phone.
WITH held AS (
    SELECT client_id, 'passport' AS kind, passport_num AS value FROM client_source
    UNION SELECT client_id, 'phone', phone FROM client_source
)
SELECT DISTINCT a.client_id, b.client_id AS other_id
FROM held AS a JOIN held AS b USING (kind, value)
WHERE value <> '' AND a.client_id <> b.client_id
