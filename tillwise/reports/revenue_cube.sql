WITH lines AS (
    SELECT strftime(order_date, '%Y-%m') AS month, country, segment, category, subtotal, order_id, customer_id
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE status = 'completed'
)
SELECT grouping(month, country, segment, category)::INTEGER AS rolled_up, month, country, segment, category,
       sum(subtotal)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM lines
GROUP BY CUBE (month, country, segment, category)
HAVING count(*) > 0
