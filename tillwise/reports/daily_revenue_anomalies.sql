WITH sales AS (
    SELECT country, order_date, sum(subtotal) AS amount
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT country, DATE '2023-01-01' + day::INTEGER AS calendar_date, back, calendar_date - 7 * back::INTEGER AS sold_on
    FROM (SELECT DISTINCT country FROM sales), range(731) AS days (day), range(14) AS weeks (back)
), histories AS (
    SELECT weeks.country, calendar_date, coalesce(sum(amount) FILTER (back = 0), 0)::DECIMAL(18, 2) AS revenue,
           list_sort(list(coalesce(amount, 0)::DECIMAL(18, 2)) FILTER (back > 0)) AS history
    FROM weeks LEFT JOIN sales ON sales.country IS NOT DISTINCT FROM weeks.country AND order_date = sold_on
    GROUP BY weeks.country, calendar_date
)
SELECT country, calendar_date, revenue, history[7] AS usual_revenue,
       list_sort([abs(earlier - history[7]) FOR earlier IN history])[7]::DECIMAL(18, 2) AS usual_deviation,
       (revenue - usual_revenue)::DOUBLE / nullif(usual_deviation, 0) AS anomaly_score
FROM histories
