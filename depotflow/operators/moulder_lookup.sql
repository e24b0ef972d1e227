-- Manufacturers that made a registered unit.
SELECT entry_id AS moulder_id, name AS moulder_name, keyphrase AS moulder_keyphrase, is_active FROM master_lists
WHERE list_name = 'moulder' AND EXISTS (FROM stock_units u WHERE u.moulder_id = entry_id)
