SELECT category, sum(subtotal)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_id) AS orders
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'completed'
GROUP BY category
ORDER BY revenue DESC NULLS FIRST, category NULLS FIRST
