-- Stock shared out to open lines of accepted orders, oldest first, per godown and product.
WITH scans AS (
    SELECT barcode_id, product_code, godown_id, lower(trim(movement_type)) AS direction,
           row_number() OVER (PARTITION BY barcode_id ORDER BY datetime_timestamp DESC, record_id DESC) AS place
    FROM stock_movement
    WHERE barcode_id IS NOT NULL AND product_code IS NOT NULL AND godown_id IS NOT NULL
      AND lower(trim(movement_type)) IN ('inward', 'outward')
), stock AS (
    SELECT godown_id, product_code, count(*) AS units FROM scans WHERE place = 1 AND direction = 'inward' GROUP BY ALL
), lines AS (
    SELECT i.order_item_id, i.order_id, c.godown_id, i.product_code, o.created_at,
           i.quantity - COALESCE(i.fulfilled, 0) AS outstanding_units
    FROM order_items i JOIN order_headers o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status IN ('Accepted', 'Partial') AND i.quantity - COALESCE(i.fulfilled, 0) > 0
), shared AS (
    SELECT l.*, CAST(greatest(0, least(outstanding_units, COALESCE(s.units, 0) + outstanding_units
                - sum(outstanding_units) OVER (PARTITION BY l.godown_id, l.product_code ORDER BY created_at, order_id, order_item_id))) AS BIGINT)
                AS allocated_units
    FROM lines l LEFT JOIN stock s ON s.godown_id = l.godown_id AND s.product_code = l.product_code
)
SELECT order_item_id, order_id, godown_id, product_code, outstanding_units, allocated_units,
       bool_and(allocated_units = outstanding_units) OVER (PARTITION BY order_id) AS ships_in_full
FROM shared
