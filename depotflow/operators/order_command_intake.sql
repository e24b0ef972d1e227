-- Distinct commands with the first malformation found ('kind' or 'missing').
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_commands ORDER BY seq),
r AS (
    SELECT seq, kind, order_id,
           CASE WHEN kind NOT IN ('create', 'decide', 'fulfil', 'complete', 'invoice', 'note') THEN 'kind'
                WHEN kind = 'create' AND (customer_id IS NULL OR items IS NULL) THEN 'missing'
                WHEN kind = 'decide' AND (order_id IS NULL OR status IS NULL) THEN 'missing'
                WHEN kind = 'fulfil' AND (order_id IS NULL OR items IS NULL OR len(items) = 0
                     OR len(list_filter(items, lambda x: x IS NULL OR x.product_code IS NULL OR x.quantity IS NULL)) > 0)
                     THEN 'missing'
                WHEN kind IN ('complete', 'invoice', 'note') AND order_id IS NULL THEN 'missing'
           END AS reason
    FROM c
)
SELECT seq, kind, order_id, reason IS NULL AS valid, reason FROM r
