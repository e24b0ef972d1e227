-- Per warehouse manager, orders of customers in the godowns they serve, each once.
SELECT u.mobile_number AS viewer_mobile, o.order_id, o.order_number, o.order_status, o.invoice_status,
       o.total_amount, o.created_at, c.business_name
FROM users u
JOIN order_headers o ON TRUE
JOIN customers c ON c.customer_id = o.customer_id
WHERE u.user_type = 'warehouse-manager'
  AND c.godown_id IN (SELECT ug.godown_id FROM user_godowns ug WHERE ug.mobile_number = u.mobile_number)
