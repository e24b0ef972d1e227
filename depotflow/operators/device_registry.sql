-- Per user, the device token of the latest successful login that sent a non-empty one.
WITH c AS (SELECT DISTINCT ON (seq) * FROM http_exchanges ORDER BY seq),
logins AS (
    SELECT seq, captured_at,
           json_extract_string(response_body, '$.message.data.user_data.mobile_number') AS mobile_number,
           json_extract_string(body, '$.device_token') AS device_token
    FROM c
    WHERE split_part(url, '?', 1) = '/login/' AND method = 'POST' AND response_status = 200
      AND json_valid(response_body)
      AND starts_with(json_extract_string(response_body, '$.message.data.access_token'), 'Bearer ')
      AND json_valid(body)
)
SELECT mobile_number, arg_max(device_token, (captured_at, seq)) AS device_token, MAX(captured_at) AS updated_at
FROM logins WHERE device_token IS NOT NULL AND device_token <> ''
GROUP BY mobile_number
