-- Rows, NULL keys and repeated keys per domain table (key = first column).
SELECT 'users' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE mobile_number IS NULL) AS BIGINT) AS null_keys, CAST(COUNT(mobile_number) - COUNT(DISTINCT mobile_number) AS BIGINT) AS repeated_keys FROM users
UNION ALL SELECT 'godowns', COUNT(*), COUNT(*) FILTER (WHERE godown_id IS NULL), COUNT(godown_id) - COUNT(DISTINCT godown_id) FROM godowns
UNION ALL SELECT 'user_godowns', COUNT(*), COUNT(*) FILTER (WHERE mobile_number IS NULL), COUNT(mobile_number) - COUNT(DISTINCT mobile_number) FROM user_godowns
UNION ALL SELECT 'products', COUNT(*), COUNT(*) FILTER (WHERE product_code IS NULL), COUNT(product_code) - COUNT(DISTINCT product_code) FROM products
UNION ALL SELECT 'customers', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(customer_id) - COUNT(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'customer_sales_agents', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(customer_id) - COUNT(DISTINCT customer_id) FROM customer_sales_agents
UNION ALL SELECT 'order_headers', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL), COUNT(order_id) - COUNT(DISTINCT order_id) FROM order_headers
UNION ALL SELECT 'order_items', COUNT(*), COUNT(*) FILTER (WHERE order_item_id IS NULL), COUNT(order_item_id) - COUNT(DISTINCT order_item_id) FROM order_items
UNION ALL SELECT 'order_timeline', COUNT(*), COUNT(*) FILTER (WHERE timeline_id IS NULL), COUNT(timeline_id) - COUNT(DISTINCT timeline_id) FROM order_timeline
UNION ALL SELECT 'order_commands', COUNT(*), COUNT(*) FILTER (WHERE seq IS NULL), COUNT(seq) - COUNT(DISTINCT seq) FROM order_commands
UNION ALL SELECT 'stock_movement', COUNT(*), COUNT(*) FILTER (WHERE record_id IS NULL), COUNT(record_id) - COUNT(DISTINCT record_id) FROM stock_movement
UNION ALL SELECT 'http_exchanges', COUNT(*), COUNT(*) FILTER (WHERE seq IS NULL), COUNT(seq) - COUNT(DISTINCT seq) FROM http_exchanges
