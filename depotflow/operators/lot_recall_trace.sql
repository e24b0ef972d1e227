-- Where the units of each production lot are.
WITH scans AS (
    SELECT barcode_id, godown_id, lower(trim(movement_type)) = 'inward' AS in_stock,
           row_number() OVER (PARTITION BY barcode_id ORDER BY datetime_timestamp DESC, record_id DESC) AS place
    FROM stock_movement
    WHERE barcode_id IS NOT NULL AND product_code IS NOT NULL AND godown_id IS NOT NULL
      AND lower(trim(movement_type)) IN ('inward', 'outward')
), units AS (
    SELECT DISTINCT lot_code, u.barcode_id, in_stock, godown_id
    FROM stock_units u LEFT JOIN scans s ON s.barcode_id = u.barcode_id AND place = 1
    WHERE lot_code IS NOT NULL
), held AS (
    SELECT lot_code, list({'godown_id': godown_id, 'units': n} ORDER BY godown_id) AS holdings
    FROM (SELECT lot_code, godown_id, count(*) AS n FROM units WHERE in_stock GROUP BY ALL) GROUP BY lot_code
), made AS (
    SELECT lot_code, min(date_of_manufacture) AS first_manufactured, max(date_of_manufacture) AS last_manufactured
    FROM stock_units WHERE lot_code IS NOT NULL GROUP BY lot_code
)
SELECT u.lot_code, count(*) AS units, count(*) FILTER (WHERE in_stock) AS units_in_stock,
       count(*) FILTER (WHERE NOT in_stock) AS units_gone, count(*) FILTER (WHERE in_stock IS NULL) AS units_unseen,
       any_value(first_manufactured) AS first_manufactured, any_value(last_manufactured) AS last_manufactured,
       COALESCE(any_value(holdings), []) AS holdings
FROM units u JOIN made m ON m.lot_code = u.lot_code LEFT JOIN held h ON h.lot_code = u.lot_code
GROUP BY u.lot_code
