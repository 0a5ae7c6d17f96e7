WITH buyers AS (
    SELECT customer_id, segment, country, age, count(DISTINCT order_id) AS total_orders,
           sum(subtotal)::DECIMAL(18, 2) AS total_spent,
           round((1000 * sum(subtotal))::BIGINT // nullif(count(subtotal), 0) * 0.001, 2)::DECIMAL(18, 2)
               AS avg_order_value,
           max(order_date) AS last_order_date, min(order_date) AS first_order_date
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
), derived AS (
    SELECT age, total_orders, total_spent, avg_order_value,
           last_order_date - first_order_date AS customer_lifetime_days,
           30 * total_orders / if(customer_lifetime_days < 30, 30, customer_lifetime_days) AS orders_per_month,
           DATE '2024-12-31' - last_order_date AS days_since_last_order,
           if(days_since_last_order > 180, 1, 0) AS churned
    FROM buyers
), ranked AS (
    SELECT feature, churned,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS midrank
    FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM derived) ON COLUMNS(* EXCLUDE churned) INTO NAME feature VALUE x)
), features AS (
    SELECT unnest(['age', 'total_orders', 'total_spent', 'avg_order_value', 'customer_lifetime_days',
                   'orders_per_month', 'days_since_last_order']) AS feature
)
SELECT feature, count(churned) AS buyers,
       (sum(midrank * churned) - sum(churned) * (sum(churned) + 1) / 2) / nullif(sum(churned) * sum(1 - churned), 0)
           AS roc_auc
FROM features LEFT JOIN ranked USING (feature)
GROUP BY feature
