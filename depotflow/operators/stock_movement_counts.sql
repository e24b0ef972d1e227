-- Inward and outward scan rows per godown, category and product.
SELECT s.godown_id, p.product_category AS category_id, s.product_code, p.product_name,
       lower(trim(s.movement_type)) AS movement_type, CAST(COUNT(*) AS BIGINT) AS product_count
FROM stock_movement s JOIN products p ON p.product_code = s.product_code
WHERE s.godown_id IS NOT NULL AND s.product_code IS NOT NULL AND s.barcode_id IS NOT NULL
  AND s.movement_type IS NOT NULL AND lower(trim(s.movement_type)) IN ('inward', 'outward')
  AND p.product_category IS NOT NULL AND p.product_category <> ''
GROUP BY ALL
