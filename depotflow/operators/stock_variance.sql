-- Expected stock beside units present by barcode, with the signed variance as text.
WITH s AS (
    SELECT *, lower(trim(movement_type)) AS direction
    FROM stock_movement
    WHERE godown_id IS NOT NULL AND product_code IS NOT NULL AND barcode_id IS NOT NULL
      AND movement_type IS NOT NULL AND lower(trim(movement_type)) IN ('inward', 'outward')
), c AS (
    SELECT s.godown_id, s.product_code,
           COUNT(*) FILTER (WHERE direction = 'inward') AS inward,
           COUNT(*) FILTER (WHERE direction = 'outward') AS outward
    FROM s JOIN products p ON p.product_code = s.product_code
    WHERE p.product_category IS NOT NULL AND p.product_category <> ''
    GROUP BY ALL
), e AS (
    SELECT godown_id, product_code,
           CAST(CASE WHEN inward > 0 AND outward > 0 THEN inward - outward
                     WHEN inward > 0 THEN inward ELSE outward END AS BIGINT) AS expected_count
    FROM c
), units AS (
    SELECT barcode_id, arg_max(godown_id, (datetime_timestamp, record_id)) AS godown_id,
           arg_max(product_code, (datetime_timestamp, record_id)) AS product_code,
           arg_max(direction, (datetime_timestamp, record_id)) AS last_movement
    FROM s GROUP BY barcode_id
), present AS (
    SELECT godown_id, product_code, COUNT(*) AS actual_count
    FROM units WHERE last_movement = 'inward' GROUP BY ALL
)
SELECT e.godown_id, e.product_code, e.expected_count,
       CAST(COALESCE(p.actual_count, 0) AS BIGINT) AS actual_count,
       CASE WHEN COALESCE(p.actual_count, 0) - e.expected_count > 0
            THEN '+' || CAST(COALESCE(p.actual_count, 0) - e.expected_count AS VARCHAR)
            ELSE CAST(COALESCE(p.actual_count, 0) - e.expected_count AS VARCHAR) END AS variance
FROM e LEFT JOIN present p ON p.godown_id = e.godown_id AND p.product_code = e.product_code
