SELECT customer_id, name, segment, country, count(DISTINCT order_id) AS total_orders,
       sum(subtotal)::DECIMAL(18, 2) AS total_spent,
       round((1000 * sum(subtotal))::BIGINT // nullif(count(subtotal), 0) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_order_value,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
GROUP BY ALL
ORDER BY total_spent DESC NULLS FIRST, customer_id
LIMIT 10
