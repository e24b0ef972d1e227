-- Per Accepted or Partial order, the lowest-seq valid complete command.
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_commands WHERE kind = 'complete' ORDER BY seq)
SELECT c.order_id, 'Completed' AS order_status, arg_min(o.total_quantity, c.seq) AS total_fulfilled,
       arg_min(c.actor_mobile, c.seq) AS processed_by, MIN(c.seq) AS completed_seq
FROM c JOIN users u ON u.mobile_number = c.actor_mobile
JOIN order_headers o ON o.order_id = c.order_id
WHERE u.user_type IN ('Administrator', 'warehouse-manager') AND o.order_status IN ('Accepted', 'Partial')
GROUP BY c.order_id
