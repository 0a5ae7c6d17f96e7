WITH purchases AS (
    SELECT order_id, customer_id, order_date, coalesce(sum(subtotal), 0) AS revenue
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
), month_ends AS (
    SELECT last_day(DATE '2022-12-01' + to_months(n::INTEGER)) AS as_of_date FROM range(25) AS months (n)
), states AS (
    SELECT as_of_date, customer_id, as_of_date - max(order_date) > 180 AS churned,
           lag(churned, 1, false) OVER (PARTITION BY customer_id ORDER BY as_of_date) AS churned_before
    FROM purchases JOIN shop_customers USING (customer_id) JOIN month_ends ON order_date <= as_of_date
    GROUP BY as_of_date, customer_id
)
SELECT as_of_date, count(customer_id) AS buyers, count(*) FILTER (churned) AS churned_buyers,
       count(*) FILTER (churned AND NOT churned_before) AS newly_churned,
       count(*) FILTER (churned_before AND NOT churned) AS won_back,
       100 * churned_buyers / nullif(buyers, 0) AS churn_rate
FROM month_ends LEFT JOIN states USING (as_of_date)
WHERE as_of_date >= DATE '2023-01-01'
GROUP BY as_of_date
ORDER BY as_of_date
