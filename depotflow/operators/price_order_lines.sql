-- Create commands' lines at catalogue price; a command naming an unknown product gives no rows.
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_commands WHERE kind = 'create' AND items IS NOT NULL ORDER BY seq),
lines AS (
    SELECT c.seq, CAST(g.i AS INTEGER) AS line_no, c.items[g.i].product_code AS product_code,
           c.items[g.i].quantity AS quantity
    FROM c, LATERAL (SELECT unnest(range(1, len(c.items) + 1)) AS i) g
), priced AS (
    SELECT l.*, p.price_per_unit FROM lines l LEFT JOIN products p ON p.product_code = l.product_code
)
SELECT seq, line_no, product_code, quantity, price_per_unit,
       CAST(price_per_unit * quantity AS DECIMAL(20, 2)) AS total_price
FROM priced
WHERE seq NOT IN (SELECT seq FROM priced WHERE price_per_unit IS NULL)
