-- Registered units with their last counted scan, where manufacturer, product and godown are known.
WITH scans AS (
    SELECT barcode_id, product_code, godown_id, datetime_timestamp AS seen, lower(trim(movement_type)) AS direction,
           row_number() OVER (PARTITION BY barcode_id ORDER BY datetime_timestamp DESC, record_id DESC) AS place
    FROM stock_movement
    WHERE barcode_id IS NOT NULL AND product_code IS NOT NULL AND godown_id IS NOT NULL
      AND lower(trim(movement_type)) IN ('inward', 'outward')
)
SELECT u.barcode_id, lot_code, series_number, product_code, moulder_id, date_of_print, date_of_manufacture,
       CASE WHEN direction = 'outward' THEN CAST(seen AS DATE) END AS date_of_sell, godown_id AS current_godown,
       seen AS date_time_last_update
FROM stock_units u JOIN scans s ON s.barcode_id = u.barcode_id AND place = 1
WHERE moulder_id IS NOT NULL
