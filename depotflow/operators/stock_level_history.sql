-- Stock levels at the end of each day: a unit is where its last scan so far left it, until its next day with a scan.
WITH days AS (
    SELECT barcode_id, CAST(datetime_timestamp AS DATE) AS stock_date, godown_id, product_code, lower(trim(movement_type)) = 'inward' AS in_stock
    FROM stock_movement
    WHERE barcode_id IS NOT NULL AND product_code IS NOT NULL AND godown_id IS NOT NULL
      AND lower(trim(movement_type)) IN ('inward', 'outward')
    QUALIFY row_number() OVER (PARTITION BY barcode_id, CAST(datetime_timestamp AS DATE) ORDER BY datetime_timestamp DESC, record_id DESC) = 1
), stays AS (
    SELECT *, lead(stock_date) OVER (PARTITION BY barcode_id ORDER BY stock_date) AS until FROM days
), changes AS (
    SELECT godown_id, product_code, stock_date, sum(units) AS change
    FROM (SELECT godown_id, product_code, stock_date, 1 AS units FROM stays WHERE in_stock
          UNION ALL SELECT godown_id, product_code, until, -1 FROM stays WHERE in_stock AND until IS NOT NULL)
    GROUP BY ALL HAVING sum(units) <> 0
)
SELECT godown_id, product_code, stock_date,
       CAST(sum(change) OVER (PARTITION BY godown_id, product_code ORDER BY stock_date) AS BIGINT) AS closing_units, CAST(change AS BIGINT) AS change
FROM changes
