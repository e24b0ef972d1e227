-- Requests for new regions; ids follow the highest region id that the list or a customer has.
WITH judged AS (
    SELECT r.*, CASE WHEN a.mobile_number IS NULL THEN 'actor' WHEN a.user_type <> 'Administrator' THEN 'role' END AS reason
    FROM requests r LEFT JOIN users a ON a.mobile_number = r.actor_mobile
    WHERE request_type = 'region'
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id)
            + greatest((SELECT max(region_id) FROM master_lists), (SELECT max(region_id) FROM customers)) END AS region_id,
       region_name, state, CASE WHEN reason IS NULL THEN region_name || ' - ' || COALESCE(state, 'None') END AS label
FROM judged
