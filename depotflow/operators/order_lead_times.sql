WITH steps AS (
    SELECT order_id, min(created_at) FILTER (action_type IN ('Accepted', 'Rejected')) AS decided_at,
           min(created_at) FILTER (action_type = 'Completed') AS completed_at
    FROM order_timeline GROUP BY order_id
)
SELECT c.godown_id, date_trunc('month', o.created_at)::DATE AS order_month, count(*) AS orders,
       count(s.decided_at) AS decided_orders, count(s.completed_at) AS completed_orders,
       median(date_diff('microsecond', o.created_at, s.decided_at) / 3600000000) AS median_decision_hours,
       median(date_diff('microsecond', o.created_at, s.completed_at) / 3600000000) AS median_completion_hours
FROM order_headers o JOIN customers c USING (customer_id) LEFT JOIN steps s USING (order_id)
GROUP BY ALL
