-- Version checks: update required when the trimmed client version, read as a number, exceeds 1.2.
WITH c AS (SELECT DISTINCT ON (seq) * FROM http_exchanges WHERE split_part(url, '?', 1) = '/version/check' ORDER BY seq),
v AS (
    SELECT seq, json_extract_string(body, '$.version') AS version
    FROM c
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.version') = 'VARCHAR'
)
SELECT seq, version,
       CASE WHEN regexp_full_match(trim(version), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(version) AS DOUBLE) > 1.2 END AS is_update_required,
       'https://apps.example.test/latest' AS app_url, FALSE AS is_sync_required
FROM v
