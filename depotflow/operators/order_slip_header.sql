-- Header fields of the printed slip for every order of the order header view.
WITH agent AS (
    SELECT customer_id, MIN(sales_agent_mobile) AS assigned_mobile
    FROM customer_sales_agents GROUP BY customer_id
)
SELECT o.order_id, 'Order #' || o.order_number AS title,
       o.order_status || ' / ' || o.invoice_status AS status_line,
       CAST(o.created_at AS DATE) AS order_date, c.business_name AS customer, c.region_id,
       COALESCE(NULLIF(g.godown_name, ''), NULLIF(c.godown_id, ''), '-') AS godown,
       CASE WHEN su.user_name IS NULL OR su.user_name = '' THEN '-' ELSE substring(su.user_name, 1, 10) END AS agent,
       o.sales_agent_mobile AS agent_mobile
FROM order_headers o
JOIN customers c ON c.customer_id = o.customer_id
JOIN agent a ON a.customer_id = c.customer_id
LEFT JOIN users su ON su.mobile_number = a.assigned_mobile
LEFT JOIN godowns g ON g.godown_id = c.godown_id
