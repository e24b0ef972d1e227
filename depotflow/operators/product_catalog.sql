-- Products with a category, with their full picture address.
SELECT product_code,
       CASE WHEN product_picture IS NULL OR product_picture = '' THEN ''
            ELSE 'https://files.example.test/' || product_picture END AS picture_url,
       product_name, product_category, product_primary_unit, product_secondary_unit, price_per_unit,
       unit_relation_pri_sec, sort_order
FROM products
WHERE product_category IS NOT NULL AND product_category <> ''
