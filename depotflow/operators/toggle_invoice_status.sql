-- Valid invoice flips per order and the flag they leave, by parity from the stored flag.
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_commands WHERE kind = 'invoice' ORDER BY seq),
n AS (
    SELECT c.order_id, any_value(o.invoice_status) AS start, COUNT(*) AS flips
    FROM c JOIN users u ON u.mobile_number = c.actor_mobile
    JOIN order_headers o ON o.order_id = c.order_id
    WHERE u.user_type = 'contributor' AND o.invoice_status IN ('Not Flagged', 'Invoiced', 'Not Invoiced')
    GROUP BY c.order_id
)
SELECT order_id, CAST(flips AS BIGINT) AS flips,
       CASE WHEN start = 'Invoiced' THEN CASE WHEN flips % 2 = 1 THEN 'Not Invoiced' ELSE 'Invoiced' END
            ELSE CASE WHEN flips % 2 = 1 THEN 'Invoiced' ELSE 'Not Invoiced' END END AS invoice_status
FROM n
