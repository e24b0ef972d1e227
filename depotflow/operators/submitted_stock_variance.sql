WITH counts AS (
    SELECT product_code, request_id, requested_at,
           try_cast(nullif(regexp_extract(expected_product_count, '\A[ \t\r\n]*([+-]?[0-9]{1,18})[ \t\r\n]*\z', 1), '') AS BIGINT) AS expected_count,
           try_cast(nullif(regexp_extract(actual_product_count, '\A[ \t\r\n]*([+-]?[0-9]{1,18})[ \t\r\n]*\z', 1), '') AS BIGINT) AS actual_count
    FROM requests WHERE request_type = 'count' AND product_code IS NOT NULL
)
SELECT product_code, request_id, expected_count, actual_count,
       if(actual_count > expected_count, '+', '') || (actual_count - expected_count)::VARCHAR AS variance,
       requested_at AS datetime_timestamp
FROM counts WHERE expected_count IS NOT NULL AND actual_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY request_id DESC) = 1
