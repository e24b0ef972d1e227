-- Orders, revenue and active orders per customer; zeros when none.
SELECT c.customer_id, CAST(COUNT(o.order_id) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(COUNT(CASE WHEN o.order_status IN ('Pending', 'Accepted', 'Partial') THEN 1 END) AS BIGINT) AS active_orders
FROM customers c LEFT JOIN order_headers o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
