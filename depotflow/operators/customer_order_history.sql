-- Per customer profile: order statistics and every order newest first.
WITH hist AS (
    SELECT customer_id, COUNT(*) AS total_orders, SUM(total_amount) AS total_revenue,
           COUNT(CASE WHEN order_status IN ('Pending', 'Accepted', 'Partial') THEN 1 END) AS active_orders,
           list({'order_id': order_id, 'order_number': order_number, 'order_status': order_status,
                 'invoice_status': invoice_status, 'created_at': created_at,
                 'total_amount': CAST(total_amount AS VARCHAR)}
                ORDER BY created_at DESC, order_id DESC) AS orders
    FROM order_headers GROUP BY customer_id
)
SELECT c.customer_id, c.business_name, g.godown_name AS warehouse_name,
       CAST(COALESCE(h.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(h.total_revenue, 0) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(COALESCE(h.active_orders, 0) AS BIGINT) AS active_orders,
       COALESCE(h.orders, []) AS orders
FROM customers c JOIN godowns g ON g.godown_id = c.godown_id
LEFT JOIN hist h ON h.customer_id = c.customer_id
