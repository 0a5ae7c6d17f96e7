WITH purchases AS (
    SELECT order_id, customer_id, order_date, coalesce(sum(subtotal), 0) AS revenue
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
    FROM purchases
)
SELECT strftime(order_date, '%Y-%m') AS month,
       CASE WHEN customer_id IS NULL THEN 'Guest' WHEN gap IS NULL THEN 'New'
            WHEN gap > 180 THEN 'Reactivated' ELSE 'Returning' END AS purchase_type,
       count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM gaps
GROUP BY ALL
