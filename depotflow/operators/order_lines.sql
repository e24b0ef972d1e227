-- Lines of known products with the product's current name and category.
SELECT i.order_item_id, i.order_id, i.product_code, p.product_name, p.product_category AS category,
       i.quantity, i.fulfilled, i.price_per_unit, i.total_price
FROM order_items i JOIN products p ON p.product_code = i.product_code
