-- The list of regions; an unknown state reads 'None'.
SELECT region_id, name AS region, state, name || ' - ' || COALESCE(state, 'None') AS region_name
FROM master_lists WHERE list_name = 'region'
