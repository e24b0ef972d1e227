-- The list of categories as people maintain it.
SELECT entry_id AS category_id, name AS category_name, sort_order, is_active FROM master_lists WHERE list_name = 'category'
