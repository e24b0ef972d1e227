-- Slip line table per order, numbered by line id, closed by a TOTAL row numbered 0.
SELECT i.order_id, CAST(row_number() OVER (PARTITION BY i.order_id ORDER BY i.order_item_id) AS INTEGER) AS line_no,
       p.product_name AS product, i.quantity AS qty, i.fulfilled AS done,
       CAST(trunc(i.price_per_unit) AS BIGINT)::VARCHAR AS rate,
       CAST(trunc(i.total_price) AS BIGINT)::VARCHAR AS total
FROM order_items i JOIN products p ON p.product_code = i.product_code
UNION ALL
SELECT order_id, 0, 'TOTAL', total_quantity, total_fulfilled, '',
       format('{:,.0f}', CAST(total_amount AS DOUBLE))
FROM order_headers
