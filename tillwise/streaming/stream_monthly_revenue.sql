SELECT strftime(order_date, '%Y-%m') AS month, category, count(*) AS line_count, sum(quantity)::BIGINT AS units_sold,
       sum(subtotal)::DECIMAL(18, 2) AS revenue
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'completed'
GROUP BY ALL
