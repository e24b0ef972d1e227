-- Per sales agent: booked orders, pending orders, revenue and active customers they created.
SELECT u.mobile_number,
       CAST((SELECT COUNT(*) FROM order_headers o WHERE o.sales_agent_mobile = u.mobile_number) AS BIGINT) AS orders,
       CAST((SELECT COUNT(*) FROM order_headers o WHERE o.sales_agent_mobile = u.mobile_number
              AND o.order_status = 'Pending') AS BIGINT) AS pending_orders,
       CAST((SELECT COALESCE(SUM(o.total_amount), 0) FROM order_headers o
              WHERE o.sales_agent_mobile = u.mobile_number) AS DECIMAL(20, 2)) AS revenue,
       CAST((SELECT COUNT(*) FROM customers c WHERE c.sales_agent_mobile = u.mobile_number
              AND c.is_active) AS BIGINT) AS active_clients
FROM users u
WHERE u.user_type = 'sales-agent'
