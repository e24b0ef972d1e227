-- Requests for new users: only administrators may ask, and each mobile number is given once, to the first.
WITH judged AS (
    SELECT r.*, CASE WHEN a.mobile_number IS NULL THEN 'actor' WHEN a.user_type <> 'Administrator' THEN 'role'
                     WHEN r.mobile_number IS NULL THEN 'mobile' WHEN k.mobile_number IS NOT NULL THEN 'exists' END AS failed
    FROM requests r LEFT JOIN users a ON a.mobile_number = r.actor_mobile LEFT JOIN users k ON k.mobile_number = r.mobile_number
    WHERE request_type = 'user'
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY mobile_number, failed IS NULL ORDER BY request_id) AS place FROM judged
)
SELECT request_id, failed IS NULL AND place = 1 AS accepted, CASE WHEN failed IS NULL AND place > 1 THEN 'exists' ELSE failed END AS reason,
       mobile_number, user_name, user_type, requested_at AS created_at
FROM placed
