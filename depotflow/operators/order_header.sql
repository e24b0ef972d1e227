-- Order header with customer, booking agent, display agent name and processor.
WITH agent AS (
    SELECT customer_id, MIN(sales_agent_mobile) AS assigned_mobile
    FROM customer_sales_agents GROUP BY customer_id
)
SELECT o.order_id, o.order_number, o.order_status, o.invoice_status, o.total_items, o.total_quantity,
       o.total_fulfilled, o.total_amount, o.created_at, c.customer_id, c.business_name, c.godown_id,
       c.region_id, o.sales_agent_mobile, su.user_name AS sales_agent_name,
       pu.mobile_number AS processed_by_mobile, pu.user_name AS processed_by_name
FROM order_headers o
JOIN customers c ON c.customer_id = o.customer_id
JOIN agent a ON a.customer_id = c.customer_id
LEFT JOIN users su ON su.mobile_number = a.assigned_mobile
LEFT JOIN users pu ON pu.mobile_number = o.processed_by
