-- Each non-administrator's assigned active customers with the orders they booked themselves.
SELECT a.sales_agent_mobile AS viewer_mobile, c.customer_id, c.business_name, c.phone_number, c.city,
       c.region_id, g.godown_name AS warehouse_name,
       CAST(COUNT(o.order_id) AS BIGINT) AS total_orders
FROM users u
JOIN customer_sales_agents a ON a.sales_agent_mobile = u.mobile_number
JOIN customers c ON c.customer_id = a.customer_id AND c.is_active
LEFT JOIN godowns g ON g.godown_id = c.godown_id
LEFT JOIN order_headers o ON o.customer_id = c.customer_id AND o.sales_agent_mobile = a.sales_agent_mobile
WHERE u.user_type <> 'Administrator'
GROUP BY a.sales_agent_mobile, c.customer_id, c.business_name, c.phone_number, c.city, c.region_id, g.godown_name
