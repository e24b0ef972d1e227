-- Row counts for the master data page.
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM users) AS users,
       (SELECT CAST(COUNT(DISTINCT user_type) AS BIGINT) FROM users) AS roles,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products) AS products,
       (SELECT CAST(COUNT(DISTINCT region_id) AS BIGINT) FROM customers) AS regions
