WITH current_orders AS (
    SELECT order_id, customer_id, order_date, status, shipping_country, update_id
    FROM (FROM shop_orders UNION ALL BY NAME FROM order_updates)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), current_items AS (
    SELECT item_id, order_id, subtotal FROM shop_order_items ANTI JOIN order_item_feed USING (item_id)
    UNION ALL
    SELECT DISTINCT item_id, order_id, subtotal FROM order_item_feed
), months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers, sum(subtotal)::DECIMAL(18, 2) AS revenue
    FROM current_orders LEFT JOIN current_items USING (order_id)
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
