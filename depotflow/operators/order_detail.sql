-- Nested order document: header, parties, summary and lines ordered by line id.
WITH agent AS (
    SELECT customer_id, MIN(sales_agent_mobile) AS assigned_mobile
    FROM customer_sales_agents GROUP BY customer_id
), lines AS (
    SELECT i.order_id,
           list({'product_code': i.product_code, 'product_name': p.product_name,
                 'category': p.product_category, 'quantity': i.quantity, 'fulfilled': i.fulfilled,
                 'price_per_unit': i.price_per_unit, 'total_price': i.total_price}
                ORDER BY i.order_item_id) AS items
    FROM order_items i JOIN products p ON p.product_code = i.product_code
    GROUP BY i.order_id
)
SELECT o.order_id, o.order_number, o.order_status, o.invoice_status, o.created_at,
       {'customer_id': c.customer_id, 'business_name': c.business_name, 'godown_id': c.godown_id,
        'region_id': c.region_id} AS customer,
       {'name': su.user_name, 'mobile': o.sales_agent_mobile} AS sales_agent,
       {'name': pu.user_name, 'mobile': pu.mobile_number} AS processed_by,
       {'total_items': o.total_items, 'total_quantity': o.total_quantity,
        'total_fulfilled': o.total_fulfilled, 'total_amount': o.total_amount} AS summary,
       COALESCE(l.items, []) AS items
FROM order_headers o
JOIN customers c ON c.customer_id = o.customer_id
JOIN agent a ON a.customer_id = c.customer_id
LEFT JOIN users su ON su.mobile_number = a.assigned_mobile
LEFT JOIN users pu ON pu.mobile_number = o.processed_by
LEFT JOIN lines l ON l.order_id = o.order_id
