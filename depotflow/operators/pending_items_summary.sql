-- Units on Pending and Accepted orders, and units shipped on Partial orders, per product.
SELECT p.product_code, p.product_name,
       CAST(COALESCE(SUM(CASE WHEN h.order_status = 'Pending' THEN i.quantity END), 0) AS BIGINT) AS pending,
       CAST(COALESCE(SUM(CASE WHEN h.order_status = 'Accepted' THEN i.quantity END), 0) AS BIGINT) AS accepted,
       CAST(COALESCE(SUM(CASE WHEN h.order_status = 'Partial' THEN i.fulfilled END), 0) AS BIGINT) AS partial
FROM order_items i
JOIN order_headers h ON h.order_id = i.order_id
JOIN products p ON p.product_code = i.product_code
GROUP BY p.product_code, p.product_name
HAVING pending > 0 OR accepted > 0 OR partial > 0
