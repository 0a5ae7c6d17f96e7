SELECT sum(subtotal)::DECIMAL(18, 2) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       round((1000 * sum(subtotal))::BIGINT // nullif(count(subtotal), 0) * 0.001, 2)::DECIMAL(18, 2) AS avg_item_value
FROM shop_orders JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
