WITH months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers, sum(subtotal)::DECIMAL(18, 2) AS revenue
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
    WHERE lower(status) = 'completed'
    GROUP BY month
), compared AS (
    SELECT *, lag(revenue) OVER (ORDER BY month NULLS LAST) AS prev_month_revenue FROM months
)
SELECT *,
       round((1000000 * (revenue - prev_month_revenue)::DECIMAL(28, 2))::BIGINT
             // nullif(100 * prev_month_revenue, 0)::BIGINT * 0.01, 1)::DECIMAL(18, 1) AS mom_growth_pct
FROM compared
ORDER BY month NULLS LAST
