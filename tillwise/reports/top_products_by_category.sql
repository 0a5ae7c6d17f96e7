WITH profits AS (
    SELECT year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter, category, product_id, name,
           sum(quantity)::BIGINT AS units_sold, sum(quantity * (price - cost))::DECIMAL(18, 2) AS total_profit
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'completed' AND order_date IS NOT NULL AND quantity * (price - cost) IS NOT NULL
    GROUP BY ALL
)
SELECT year, quarter, category,
       row_number() OVER (PARTITION BY year, quarter, category ORDER BY total_profit DESC, product_id)::INTEGER
           AS profit_rank,
       product_id, name, units_sold, total_profit
FROM profits
QUALIFY profit_rank <= 3
