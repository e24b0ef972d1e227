-- Orders each warehouse manager handled, and how many are now Completed, per assigned godown.
WITH managers AS (
    SELECT mobile_number, user_name FROM users WHERE user_type = 'warehouse-manager'
), handled AS (
    SELECT DISTINCT t.action_by_mobile AS mobile_number, t.order_id
    FROM order_timeline t
    WHERE t.action_type IN ('Accepted', 'Partial')
), totals AS (
    SELECT h.mobile_number, COUNT(*) AS handled_orders,
           COUNT(CASE WHEN o.order_status = 'Completed' THEN 1 END) AS completed_orders
    FROM handled h LEFT JOIN order_headers o ON o.order_id = h.order_id
    GROUP BY h.mobile_number
), assigned AS (
    SELECT DISTINCT ug.mobile_number, g.godown_name, g.godown_id
    FROM user_godowns ug LEFT JOIN godowns g ON g.godown_id = ug.godown_id
)
SELECT m.mobile_number, m.user_name, a.godown_name, a.godown_id,
       CAST(COALESCE(t.handled_orders, 0) AS BIGINT) AS handled_orders,
       CAST(COALESCE(t.completed_orders, 0) AS BIGINT) AS completed_orders,
       CAST(CASE WHEN COALESCE(t.handled_orders, 0) = 0 THEN 0
                 ELSE ((20000 * t.completed_orders + t.handled_orders) // (2 * t.handled_orders)) / 100.0
            END AS DECIMAL(5, 2)) AS completion_rate
FROM managers m
LEFT JOIN assigned a ON a.mobile_number = m.mobile_number
LEFT JOIN totals t ON t.mobile_number = m.mobile_number
