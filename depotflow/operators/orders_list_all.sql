-- Every order of a known customer with its business name, newest first.
SELECT o.order_id, o.order_number, o.total_items, o.total_quantity, o.total_fulfilled, o.order_status,
       o.invoice_status, o.total_amount, o.created_at, c.business_name
FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
ORDER BY o.created_at DESC, o.order_id DESC
