WITH owed AS (
    SELECT c.godown_id, i.product_code, count(DISTINCT o.order_id) AS open_orders,
           sum(i.quantity - coalesce(i.fulfilled, 0))::BIGINT AS outstanding_units
    FROM order_headers o JOIN customers c USING (customer_id) JOIN order_items i USING (order_id)
    WHERE o.order_status IN ('Pending', 'Accepted', 'Partial') AND i.quantity - coalesce(i.fulfilled, 0) > 0
    GROUP BY ALL
), last_scans AS (
    SELECT product_code, godown_id, lower(trim(movement_type)) AS direction FROM stock_movement
    WHERE godown_id IS NOT NULL AND product_code IS NOT NULL AND barcode_id IS NOT NULL
      AND lower(trim(movement_type)) IN ('inward', 'outward')
    QUALIFY row_number() OVER (PARTITION BY barcode_id ORDER BY datetime_timestamp DESC, record_id DESC) = 1
), counted AS (
    SELECT w.*, (SELECT count(*) FROM last_scans s WHERE s.direction = 'inward' AND s.product_code = w.product_code
                 AND s.godown_id = w.godown_id) AS units_in_stock,
           (SELECT count(*) FROM last_scans s WHERE s.direction = 'inward' AND s.product_code = w.product_code) AS everywhere
    FROM owed w
)
SELECT godown_id, product_code, open_orders, outstanding_units, units_in_stock, everywhere - units_in_stock AS units_elsewhere,
       greatest(outstanding_units - units_in_stock, 0) AS shortage
FROM counted
