WITH purchases AS (
    SELECT order_id, customer_id, order_date, coalesce(sum(subtotal), 0) AS revenue
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
), cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date)) AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM purchases JOIN shop_customers USING (customer_id)
    GROUP BY customer_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, order_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_buyers, active_buyers / cohort_size AS retention,
       sum(revenue)::DECIMAL(18, 2) AS revenue
FROM purchases JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
