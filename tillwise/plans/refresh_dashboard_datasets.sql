WITH lines AS (
    FROM shop_orders JOIN shop_order_items USING (order_id) WHERE status = 'completed'
), charts (chart, label, revenue, orders, customers) AS (
    SELECT 'month', strftime(order_date, '%Y-%m'), sum(subtotal), count(DISTINCT order_id), count(DISTINCT customer_id)
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id) WHERE lower(status) = 'completed' GROUP BY 2
    UNION ALL
    SELECT 'category', category, sum(subtotal), count(DISTINCT order_id), NULL
    FROM lines JOIN shop_products USING (product_id) GROUP BY 2
    UNION ALL
    SELECT 'country', country, sum(subtotal), count(DISTINCT order_id), NULL
    FROM lines JOIN shop_customers USING (customer_id) GROUP BY 2
    UNION ALL
    SELECT 'segment', segment, sum(subtotal), NULL, count(DISTINCT customer_id)
    FROM lines JOIN shop_customers USING (customer_id) GROUP BY 2
)
SELECT chart, label, revenue::DECIMAL(18, 2) AS revenue, orders, customers,
       if(chart = 'category', revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY chart), 0)::DOUBLE, NULL)
           AS revenue_share
FROM charts
