-- Every customer of a known godown, active or not, with the godown name.
SELECT c.*, g.godown_name AS warehouse_name
FROM customers c JOIN godowns g ON g.godown_id = c.godown_id
