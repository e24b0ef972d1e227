-- Per Pending order, the lowest-seq valid decision by an administrator or warehouse manager.
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_commands WHERE kind = 'decide' ORDER BY seq),
valid AS (
    SELECT c.order_id, c.status, c.actor_mobile, c.seq
    FROM c JOIN users u ON u.mobile_number = c.actor_mobile
    JOIN order_headers o ON o.order_id = c.order_id
    WHERE u.user_type IN ('Administrator', 'warehouse-manager') AND c.status IN ('Accepted', 'Rejected')
      AND o.order_status = 'Pending'
)
SELECT order_id, arg_min(status, seq) AS order_status, arg_min(actor_mobile, seq) AS processed_by,
       MIN(seq) AS decided_seq
FROM valid GROUP BY order_id
