-- Per known user, the product codes listed for them, without empty ones.
SELECT user_mobile, COALESCE(list_sort(list(product_code) FILTER (WHERE product_code <> '')), []) AS product_codes
FROM user_products WHERE user_mobile IN (SELECT mobile_number FROM users)
GROUP BY user_mobile
