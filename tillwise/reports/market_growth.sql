WITH quarters AS (
    SELECT country, q::INTEGER AS quarter,
           coalesce(sum(subtotal) FILTER (year(order_date) = 2024 AND quarter(order_date) = q), 0) AS now,
           coalesce(sum(subtotal) FILTER (year(order_date) = 2023 AND quarter(order_date) = q), 0) AS before
    FROM (
        SELECT country, order_date, subtotal, unnest([1, 2, 3, 4]) AS q
        FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
        WHERE status = 'completed' AND year(order_date) IN (2023, 2024)
    )
    GROUP BY country, q
)
SELECT country, quarter, now::DECIMAL(18, 2) AS revenue, before::DECIMAL(18, 2) AS prior_year_revenue,
       round((1000000 * (now - before))::BIGINT
             // if(before > 0, 100 * before, NULL)::BIGINT * 0.01, 1)::DECIMAL(18, 1) AS yoy_growth_pct,
       CASE WHEN now > before THEN 'Growing' WHEN now < before THEN 'Declining' ELSE 'Flat' END AS trend
FROM quarters
