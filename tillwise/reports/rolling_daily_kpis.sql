WITH purchases AS (
    SELECT order_id, customer_id, order_date, coalesce(sum(subtotal), 0) AS revenue
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT DATE '2023-01-01' + n::INTEGER AS calendar_date FROM range(731) AS days (n)
)
SELECT calendar_date, count(*) FILTER (order_date = calendar_date) AS orders,
       coalesce(sum(p.revenue) FILTER (order_date = calendar_date), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(p.revenue) FILTER (order_date >= calendar_date - 29), 0)::DECIMAL(18, 2) AS revenue_30d,
       count(DISTINCT customer_id) FILTER (order_date >= calendar_date - 29) AS customers_30d,
       count(DISTINCT customer_id) AS unchurned_customers
FROM calendar LEFT JOIN purchases p ON order_date BETWEEN calendar_date - 180 AND calendar_date
GROUP BY calendar_date
ORDER BY calendar_date
