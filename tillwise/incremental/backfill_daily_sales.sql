SELECT order_date, category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
       sum(subtotal)::DECIMAL(18, 2) AS revenue
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY ALL
