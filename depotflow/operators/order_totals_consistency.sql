-- Orders whose stored totals differ from the sums of their lines.
WITH sums AS (
    SELECT order_id, COUNT(*) AS line_count, SUM(quantity) AS quantity_sum, SUM(fulfilled) AS fulfilled_sum,
           SUM(total_price) AS amount_sum
    FROM order_items GROUP BY order_id
), checked AS (
    SELECT o.order_id, o.total_items, CAST(COALESCE(s.line_count, 0) AS BIGINT) AS line_count,
           o.total_quantity, CAST(COALESCE(s.quantity_sum, 0) AS BIGINT) AS quantity_sum,
           o.total_fulfilled, CAST(COALESCE(s.fulfilled_sum, 0) AS BIGINT) AS fulfilled_sum,
           o.total_amount, CAST(COALESCE(s.amount_sum, 0) AS DECIMAL(20, 2)) AS amount_sum
    FROM order_headers o LEFT JOIN sums s ON s.order_id = o.order_id
)
SELECT * FROM checked
WHERE total_items IS DISTINCT FROM line_count OR total_quantity IS DISTINCT FROM quantity_sum
   OR total_fulfilled IS DISTINCT FROM fulfilled_sum OR total_amount IS DISTINCT FROM amount_sum
