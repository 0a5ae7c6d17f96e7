WITH totals AS (
    SELECT strftime(order_date, '%Y-%m') AS month, category, sum(subtotal)::DECIMAL(18, 2) AS revenue,
           sum(quantity * price)::DECIMAL(18, 2) AS list_revenue, sum(quantity * cost)::DECIMAL(18, 2) AS cost_of_goods
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'completed' AND quantity + subtotal + price + cost IS NOT NULL
    GROUP BY ALL
)
SELECT *, (list_revenue - cost_of_goods)::DECIMAL(18, 2) AS list_profit,
       (revenue - cost_of_goods)::DECIMAL(18, 2) AS realized_profit,
       round((1000000 * realized_profit::DECIMAL(28, 2))::BIGINT
             // nullif(100 * revenue, 0)::BIGINT * 0.01, 1)::DECIMAL(18, 1) AS realized_margin_pct
FROM totals
