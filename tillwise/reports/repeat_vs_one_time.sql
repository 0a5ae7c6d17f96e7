WITH spenders AS (
    SELECT if(count(DISTINCT order_id) > 1, 'Repeat', 'One-Time') AS customer_type, sum(subtotal) AS spend
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY customer_id
)
SELECT customer_type, count(*) AS customer_count,
       round((1000 * sum(spend))::BIGINT // nullif(count(spend), 0) * 0.001, 2)::DECIMAL(18, 2) AS avg_spending
FROM spenders
GROUP BY customer_type
ORDER BY customer_type
