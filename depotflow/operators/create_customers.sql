-- Requests for new customers; an administrator has to name an agent. Ids follow the highest customer id.
WITH judged AS (
    SELECT r.*, CASE WHEN a.mobile_number IS NULL THEN 'actor'
                     WHEN a.user_type = 'Administrator' AND COALESCE(len([x FOR x IN r.sales_agents IF x IS NOT NULL]), 0) = 0 THEN 'agents'
                END AS reason
    FROM requests r LEFT JOIN users a ON a.mobile_number = r.actor_mobile
    WHERE request_type = 'customer'
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id)
            + (SELECT max(customer_id) FROM customers) END AS customer_id,
       business_name, contact_person_name, godown_id, phone_number, city, judged.region_id, gstin, address, email, pin_code,
       whatsapp_number, alternate_phone, g.name || ' - ' || COALESCE(g.state, 'None') AS region_name,
       actor_mobile AS sales_agent_mobile, requested_at AS created_at
FROM judged LEFT JOIN master_lists g ON g.list_name = 'region' AND g.region_id = judged.region_id
