WITH buyers AS (
    SELECT customer_id, segment, country, age, count(DISTINCT order_id) AS total_orders,
           sum(subtotal)::DECIMAL(18, 2) AS total_spent,
           round((1000 * sum(subtotal))::BIGINT // nullif(count(subtotal), 0) * 0.001, 2)::DECIMAL(18, 2)
               AS avg_order_value,
           max(order_date) AS last_order_date, min(order_date) AS first_order_date
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT customer_id, age, total_orders, total_spent, avg_order_value,
       (last_order_date - first_order_date)::INTEGER AS customer_lifetime_days,
       30 * total_orders / if(customer_lifetime_days < 30, 30, customer_lifetime_days) AS orders_per_month,
       (dense_rank() OVER (ORDER BY segment NULLS LAST) - 1)::INTEGER AS segment_encoded,
       (dense_rank() OVER (ORDER BY country NULLS LAST) - 1)::INTEGER AS country_encoded,
       if(DATE '2024-12-31' - last_order_date > 180, 1, 0) AS churned
FROM buyers
