WITH months AS (
    SELECT sum(subtotal) AS revenue, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
    WHERE lower(status) = 'completed'
    GROUP BY strftime(order_date, '%Y-%m')
), buyers AS (
    SELECT if(DATE '2024-12-31' - max(order_date) > 180, 1, 0) AS churned
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY customer_id, segment, country, age
)
SELECT coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS total_revenue, coalesce(sum(orders), 0)::BIGINT AS total_orders,
       max(customers) AS active_customers, (SELECT 100 * sum(churned) / nullif(count(*), 0) FROM buyers) AS churn_rate
FROM months
