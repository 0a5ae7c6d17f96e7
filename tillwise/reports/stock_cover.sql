WITH sales AS (
    SELECT product_id, sum(quantity) FILTER (order_date >= DATE '2024-10-03') AS units,
           max(order_date) AS last_sold_date
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date <= DATE '2024-12-31'
    GROUP BY product_id
)
SELECT product_id, stock, coalesce(units, 0)::BIGINT AS units_90d, last_sold_date,
       90 * if(stock < 0, 0, stock) / if(units > 0, units, NULL) AS days_of_cover,
       (if(stock < 0, 0, stock) * cost)::DECIMAL(18, 2) AS stock_value
FROM shop_products LEFT JOIN sales USING (product_id)
