-- One row per catalogue product and physical unit, with the unit's current godown.
WITH s AS (
    SELECT *, lower(trim(movement_type)) AS direction
    FROM stock_movement
    WHERE godown_id IS NOT NULL AND product_code IS NOT NULL AND barcode_id IS NOT NULL
      AND movement_type IS NOT NULL AND lower(trim(movement_type)) IN ('inward', 'outward')
), units AS (
    SELECT barcode_id, arg_max(godown_id, (datetime_timestamp, record_id)) AS current_godown,
           arg_max(product_code, (datetime_timestamp, record_id)) AS product_code
    FROM s GROUP BY barcode_id
)
SELECT p.product_code, p.product_name, u.barcode_id, u.current_godown
FROM products p JOIN units u ON u.product_code = p.product_code
WHERE p.product_category IS NOT NULL AND p.product_category <> ''
