-- Agents of the accepted new customers: an administrator's list, or else whoever asked.
WITH accepted AS (
    SELECT r.*, a.user_type AS role, row_number() OVER (ORDER BY request_id) + (SELECT max(customer_id) FROM customers) AS customer_id
    FROM requests r JOIN users a ON a.mobile_number = r.actor_mobile
    WHERE request_type = 'customer' AND (a.user_type <> 'Administrator' OR len([x FOR x IN r.sales_agents IF x IS NOT NULL]) > 0)
)
SELECT customer_id, unnest(CASE WHEN role = 'Administrator' THEN [x FOR x IN sales_agents IF x IS NOT NULL] ELSE [actor_mobile] END)
           AS sales_agent_mobile, actor_mobile AS assigned_by
FROM accepted
