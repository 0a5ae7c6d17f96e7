WITH spenders AS (
    SELECT customer_id, coalesce(DATE '2024-12-31' - max(order_date) > 180, false) AS churned, sum(subtotal) AS spend
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY customer_id
), members AS (
    SELECT customer_id, 'country' AS dimension, country AS group_value FROM shop_customers
    UNION ALL SELECT customer_id, 'segment', segment FROM shop_customers
    UNION ALL SELECT customer_id, 'age_decade', (age - (age % 10 + 10) % 10)::VARCHAR FROM shop_customers
)
SELECT dimension, group_value, count(*) AS customers, count(churned) AS buyers,
       count(*) FILTER (churned) AS churned_buyers, 100 * churned_buyers / nullif(buyers, 0) AS churn_rate,
       coalesce(sum(spend) FILTER (churned), 0)::DECIMAL(18, 2) AS churned_spend
FROM members LEFT JOIN spenders USING (customer_id)
GROUP BY dimension, group_value
