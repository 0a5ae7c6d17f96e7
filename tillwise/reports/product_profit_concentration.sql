WITH profits AS (
    SELECT product_id, sum(quantity * (price - cost))::DECIMAL(18, 2) AS total_profit
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'completed'
    GROUP BY product_id
    HAVING total_profit > 0
), ranked AS (
    SELECT *, row_number() OVER best AS profit_rank, sum(total_profit) OVER best AS so_far,
           sum(total_profit) OVER () AS overall
    FROM profits
    WINDOW best AS (ORDER BY total_profit DESC, product_id)
)
SELECT product_id, total_profit, profit_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (so_far - total_profit) < 80 * overall THEN 'A'
            WHEN 100 * (so_far - total_profit) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
