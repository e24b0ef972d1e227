-- Each barcode's last counted scan (latest time, then highest record id).
WITH s AS (
    SELECT *, lower(trim(movement_type)) AS direction
    FROM stock_movement
    WHERE godown_id IS NOT NULL AND product_code IS NOT NULL AND barcode_id IS NOT NULL
      AND movement_type IS NOT NULL AND lower(trim(movement_type)) IN ('inward', 'outward')
)
SELECT barcode_id,
       arg_max(product_code, (datetime_timestamp, record_id)) AS product_code,
       arg_max(godown_id, (datetime_timestamp, record_id)) AS current_godown,
       arg_max(direction, (datetime_timestamp, record_id)) AS last_movement,
       arg_max(direction, (datetime_timestamp, record_id)) = 'inward' AS in_stock,
       max(datetime_timestamp) AS last_seen,
       CAST(COUNT(*) AS BIGINT) AS scan_count
FROM s GROUP BY barcode_id
