-- Expected units per godown and product: inward minus outward, or the one count that exists.
WITH c AS (
    SELECT s.godown_id, p.product_category AS category_id, s.product_code, p.product_name,
           COUNT(*) FILTER (WHERE lower(trim(s.movement_type)) = 'inward') AS inward,
           COUNT(*) FILTER (WHERE lower(trim(s.movement_type)) = 'outward') AS outward
    FROM stock_movement s JOIN products p ON p.product_code = s.product_code
    WHERE s.godown_id IS NOT NULL AND s.product_code IS NOT NULL AND s.barcode_id IS NOT NULL
      AND s.movement_type IS NOT NULL AND lower(trim(s.movement_type)) IN ('inward', 'outward')
      AND p.product_category IS NOT NULL AND p.product_category <> ''
    GROUP BY ALL
)
SELECT godown_id, category_id, product_code, product_name,
       CAST(CASE WHEN inward > 0 AND outward > 0 THEN inward - outward
                 WHEN inward > 0 THEN inward ELSE outward END AS BIGINT) AS product_count
FROM c
