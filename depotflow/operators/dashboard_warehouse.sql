-- Per warehouse manager: order counts by stage among customers of the godowns they serve.
SELECT u.mobile_number,
       CAST(COUNT(CASE WHEN o.order_status = 'Pending' THEN 1 END) AS BIGINT) AS pending_acceptance,
       CAST(COUNT(CASE WHEN o.order_status = 'Partial' THEN 1 END) AS BIGINT) AS partial_fulfilled,
       CAST(COUNT(CASE WHEN o.order_status IN ('Pending', 'Accepted', 'Partial') THEN 1 END) AS BIGINT) AS in_progress,
       CAST(COUNT(CASE WHEN o.order_status = 'Completed' THEN 1 END) AS BIGINT) AS completed
FROM users u
LEFT JOIN (
    SELECT DISTINCT ug.mobile_number, o.order_id, o.order_status
    FROM user_godowns ug
    JOIN customers c ON c.godown_id = ug.godown_id
    JOIN order_headers o ON o.customer_id = c.customer_id
) o ON o.mobile_number = u.mobile_number
WHERE u.user_type = 'warehouse-manager'
GROUP BY u.mobile_number
