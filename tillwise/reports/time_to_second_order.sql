WITH purchases AS (
    SELECT order_id, customer_id, order_date, coalesce(sum(subtotal), 0) AS revenue
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT segment, count(*) > 1 AS repeated,
           (coalesce(list(order_date ORDER BY order_date)[2], DATE '2024-12-31') - min(order_date))::INTEGER AS days
    FROM purchases JOIN shop_customers USING (customer_id)
    WHERE order_date <= DATE '2024-12-31'
    GROUP BY customer_id, segment
), steps AS (
    SELECT segment, days, (sum(count(*)) OVER (PARTITION BY segment ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (repeated) AS repeaters
    FROM waits
    GROUP BY segment, days
)
SELECT *, product(1 - repeaters / at_risk) OVER (PARTITION BY segment ORDER BY days) AS still_one_time
FROM steps
WHERE repeaters > 0
