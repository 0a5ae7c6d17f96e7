WITH sold AS (
    SELECT product_id, name, category, price, cost, sum(quantity)::BIGINT AS units_sold
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT product_id, name, category, price AS selling_price, cost, (price - cost)::DECIMAL(18, 2) AS gross_profit,
       round((1000000 * gross_profit::DECIMAL(28, 2))::BIGINT
             // nullif(100 * price, 0)::BIGINT * 0.01, 1)::DECIMAL(18, 1) AS margin_pct,
       units_sold, (units_sold * gross_profit)::DECIMAL(18, 2) AS total_profit
FROM sold
ORDER BY total_profit DESC NULLS FIRST, product_id
