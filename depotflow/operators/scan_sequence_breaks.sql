WITH scans AS (
    SELECT record_id, barcode_id, product_code, godown_id, lower(trim(movement_type)) AS direction, datetime_timestamp
    FROM stock_movement
    WHERE godown_id IS NOT NULL AND product_code IS NOT NULL AND barcode_id IS NOT NULL
      AND lower(trim(movement_type)) IN ('inward', 'outward')
), paired AS (
    SELECT *, lag(record_id) OVER unit AS previous_record_id, lag(godown_id) OVER unit AS previous_godown,
           lag(direction) OVER unit AS previous_direction
    FROM scans WINDOW unit AS (PARTITION BY barcode_id ORDER BY datetime_timestamp, record_id)
), judged AS (
    SELECT *, CASE
        WHEN direction = 'inward' AND previous_direction = 'inward'
            THEN if(godown_id = previous_godown, 'repeated inward', 'moved without outward')
        WHEN direction = 'outward' AND previous_direction IS DISTINCT FROM 'inward' THEN 'outward not in stock'
        WHEN direction = 'outward' AND godown_id <> previous_godown THEN 'outward elsewhere' END AS problem
    FROM paired
)
SELECT record_id, barcode_id, product_code, godown_id, direction, problem, previous_record_id, previous_godown, datetime_timestamp
FROM judged WHERE problem IS NOT NULL
