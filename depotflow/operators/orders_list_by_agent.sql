-- Per sales agent or sales manager, orders of customers assigned to them (assignment rows repeat orders).
SELECT u.mobile_number AS viewer_mobile, o.order_id, o.order_number, o.order_status, o.invoice_status,
       o.total_amount, o.created_at, c.business_name
FROM users u
JOIN customer_sales_agents a ON a.sales_agent_mobile = u.mobile_number
JOIN order_headers o ON o.customer_id = a.customer_id
JOIN customers c ON c.customer_id = o.customer_id
WHERE u.user_type IN ('sales-agent', 'sales-manager')
