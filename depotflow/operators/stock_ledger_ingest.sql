-- Accepted scans: all required fields present, empty batch id as NULL.
SELECT record_id, NULLIF(batch_id, '') AS batch_id, godown_id, product_code, barcode_id, movement_type,
       comments, datetime_timestamp
FROM stock_movement
WHERE godown_id IS NOT NULL AND product_code IS NOT NULL AND barcode_id IS NOT NULL AND movement_type IS NOT NULL
