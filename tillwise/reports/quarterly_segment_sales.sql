SELECT year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter, segment,
       count(DISTINCT order_id) AS orders, sum(subtotal)::DECIMAL(18, 2) AS revenue,
       round((1000 * sum(subtotal))::BIGINT // nullif(count(subtotal), 0) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_order_value
FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
GROUP BY ALL
ORDER BY year NULLS LAST, quarter, revenue DESC NULLS FIRST, segment NULLS FIRST
