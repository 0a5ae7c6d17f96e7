WITH routes AS (
    SELECT nullif(trim(lower(country), ' '), '') AS home_country,
           nullif(trim(lower(shipping_country), ' '), '') AS shipping_country,
           count(DISTINCT order_id) AS orders, sum(subtotal)::DECIMAL(18, 2) AS revenue
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY 1, 2
)
SELECT *, orders / sum(orders) OVER (PARTITION BY home_country) AS order_share,
       home_country <> shipping_country AS is_cross_border
FROM routes
