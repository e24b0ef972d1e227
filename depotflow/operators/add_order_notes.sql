-- Timeline entries for note commands on existing orders by known users.
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_commands WHERE kind = 'note' AND order_id IS NOT NULL ORDER BY seq)
SELECT c.seq, c.order_id, 'Note Added' AS action_type, 'Note Added' AS message, c.notes AS note,
       c.actor_mobile AS action_by_mobile, u.user_name AS action_by_name, c.ts AS created_at,
       CAST(COALESCE(len(c.image_names), 0) AS INTEGER) AS image_count
FROM c JOIN users u ON u.mobile_number = c.actor_mobile
JOIN order_headers o ON o.order_id = c.order_id
