SELECT country, count(DISTINCT order_id) AS total_orders, sum(subtotal)::DECIMAL(18, 2) AS total_revenue
FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
GROUP BY country
ORDER BY total_revenue DESC NULLS FIRST, country NULLS FIRST
