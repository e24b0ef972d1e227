-- Each catalogue product with its physical units (by barcode) and their current godowns.
WITH s AS (
    SELECT *, lower(trim(movement_type)) AS direction
    FROM stock_movement
    WHERE godown_id IS NOT NULL AND product_code IS NOT NULL AND barcode_id IS NOT NULL
      AND movement_type IS NOT NULL AND lower(trim(movement_type)) IN ('inward', 'outward')
), units AS (
    SELECT barcode_id, arg_max(godown_id, (datetime_timestamp, record_id)) AS current_godown,
           arg_max(product_code, (datetime_timestamp, record_id)) AS product_code
    FROM s GROUP BY barcode_id
), per_product AS (
    SELECT product_code, COUNT(*) AS unit_count,
           list({'barcode_id': barcode_id, 'current_godown': current_godown} ORDER BY barcode_id) AS units
    FROM units GROUP BY product_code
)
SELECT p.product_code, p.product_name, CAST(COALESCE(u.unit_count, 0) AS BIGINT) AS unit_count, u.units
FROM products p LEFT JOIN per_product u ON u.product_code = p.product_code
WHERE p.product_category IS NOT NULL AND p.product_category <> ''
