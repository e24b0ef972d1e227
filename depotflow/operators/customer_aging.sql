-- Customers with Pending or Partial orders and the age of the oldest, as of 2027-01-01.
WITH open_orders AS (
    SELECT customer_id, COUNT(*) AS open_orders, MIN(created_at) AS oldest
    FROM order_headers
    WHERE order_status IN ('Pending', 'Partial')
    GROUP BY customer_id
), aged AS (
    SELECT c.customer_id, c.business_name, c.region_id, CAST(o.open_orders AS BIGINT) AS open_orders,
           CAST((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(o.oldest)) // 3600000000 AS BIGINT) AS waiting_hours
    FROM open_orders o JOIN customers c ON c.customer_id = o.customer_id
)
SELECT customer_id, business_name, region_id, open_orders, waiting_hours,
       CAST(waiting_hours // 24 AS VARCHAR) || 'd ' || CAST(waiting_hours % 24 AS VARCHAR) || 'h' AS waiting_days
FROM aged
ORDER BY waiting_hours DESC, customer_id
