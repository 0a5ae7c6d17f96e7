SELECT customer_id, order_date AS last_order_date, order_date + 181 AS churned_on,
       lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_on
FROM shop_orders
WHERE lower(status) = 'completed' AND customer_id IS NOT NULL AND order_date <= DATE '2024-12-31'
QUALIFY coalesce(returned_on, DATE '2024-12-31') - order_date > 180
