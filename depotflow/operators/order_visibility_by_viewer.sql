-- Distinct orders each scoped viewer's order list shows.
SELECT DISTINCT u.mobile_number, o.order_id, u.user_type
FROM users u
JOIN order_headers o ON TRUE
JOIN customers c ON c.customer_id = o.customer_id
WHERE (u.user_type = 'warehouse-manager'
       AND c.godown_id IN (SELECT ug.godown_id FROM user_godowns ug WHERE ug.mobile_number = u.mobile_number))
   OR (u.user_type IN ('sales-agent', 'sales-manager')
       AND o.customer_id IN (SELECT a.customer_id FROM customer_sales_agents a
                             WHERE a.sales_agent_mobile = u.mobile_number))
