-- Global order count, revenue and active customers for the contributor dashboard.
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM order_headers) AS total_orders,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20, 2)) FROM order_headers) AS total_revenue,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM customers WHERE is_active) AS active_customers
