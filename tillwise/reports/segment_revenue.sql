SELECT segment, sum(subtotal)::DECIMAL(18, 2) AS revenue, count(DISTINCT customer_id) AS customers
FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
GROUP BY segment
ORDER BY revenue DESC NULLS FIRST, segment NULLS FIRST
