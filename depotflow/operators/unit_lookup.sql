-- Units that a product is sold in, by their exact name.
SELECT entry_id AS unit_name, name AS unit_friendly_name, is_active FROM master_lists
WHERE list_name = 'unit' AND entry_id IN (SELECT product_primary_unit FROM products WHERE product_primary_unit IS NOT NULL
                                          UNION SELECT product_secondary_unit FROM products WHERE product_secondary_unit IS NOT NULL)
