SELECT item_id, order_id, product_id, quantity, unit_price, subtotal, customer_id, order_date
FROM shop_orders JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
