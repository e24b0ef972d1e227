-- Global totals for the administrator dashboard.
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM users) AS total_users,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products) AS total_products,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20, 2)) FROM order_headers) AS total_revenue,
       CAST(0 AS BIGINT) AS pending_alerts
