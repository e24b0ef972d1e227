-- Sessions from login and logout calls: each ends at the user's next login or its first logout after it.
WITH c AS (SELECT DISTINCT ON (seq) * FROM http_exchanges ORDER BY seq),
logins AS (
    SELECT seq, captured_at,
           substring(json_extract_string(response_body, '$.message.data.access_token'), 8) AS session_id,
           json_extract_string(response_body, '$.message.data.user_data.mobile_number') AS mobile_number
    FROM c
    WHERE split_part(url, '?', 1) = '/login/' AND method = 'POST' AND response_status = 200
      AND json_valid(response_body)
      AND starts_with(json_extract_string(response_body, '$.message.data.access_token'), 'Bearer ')
), logouts AS (
    SELECT seq, captured_at, substring("authorization", 8) AS session_id
    FROM c WHERE split_part(url, '?', 1) = '/logout/' AND starts_with("authorization", 'Bearer ')
), ordered AS (
    SELECT *, lead(captured_at) OVER (PARTITION BY mobile_number ORDER BY captured_at, seq) AS next_login
    FROM logins
), ended AS (
    SELECT o.session_id, o.mobile_number, o.captured_at AS valid_from, o.next_login,
           (SELECT MIN(l.captured_at) FROM logouts l
             WHERE l.session_id = o.session_id
               AND (l.captured_at > o.captured_at OR (l.captured_at = o.captured_at AND l.seq > o.seq))) AS logout_at
    FROM ordered o
)
SELECT session_id, mobile_number,
       CASE WHEN COALESCE(least(next_login, logout_at), next_login, logout_at) IS NULL THEN 'valid' ELSE 'invalid' END AS status,
       valid_from, COALESCE(least(next_login, logout_at), next_login, logout_at) AS valid_to
FROM ended
