WITH categories AS (
    SELECT category, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS units_sold,
           sum(subtotal)::DECIMAL(18, 2) AS revenue,
           round((1000 * sum(price))::BIGINT // nullif(count(price), 0) * 0.001, 2)::DECIMAL(18, 2) AS avg_price
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'completed'
    GROUP BY category
)
SELECT *,
       round((1000000 * revenue::DECIMAL(28, 2))::BIGINT
             // nullif(100 * sum(revenue) OVER (), 0)::BIGINT * 0.01, 1)::DECIMAL(18, 1) AS revenue_pct
FROM categories
ORDER BY revenue DESC NULLS FIRST, category NULLS FIRST
