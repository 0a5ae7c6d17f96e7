SELECT segment, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS total_orders,
       sum(subtotal)::DECIMAL(18, 2) AS total_revenue,
       round((1000 * sum(subtotal))::BIGINT // nullif(count(subtotal), 0) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_order_value,
       round((1000 * sum(subtotal))::BIGINT // customers * 0.001, 2)::DECIMAL(18, 2) AS revenue_per_customer
FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
GROUP BY segment
ORDER BY total_revenue DESC NULLS FIRST, segment NULLS FIRST
