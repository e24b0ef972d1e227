-- Active customers with godown name and order count, zero included.
SELECT c.customer_id, c.business_name, c.phone_number, c.city, c.region_id, g.godown_name AS warehouse_name,
       CAST((SELECT COUNT(*) FROM order_headers o WHERE o.customer_id = c.customer_id) AS BIGINT) AS total_orders
FROM customers c LEFT JOIN godowns g ON g.godown_id = c.godown_id
WHERE c.is_active
