SELECT country, sum(subtotal)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_id) AS orders
FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
GROUP BY country
ORDER BY revenue DESC NULLS FIRST, country NULLS FIRST
