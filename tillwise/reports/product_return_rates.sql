WITH outcomes AS (
    SELECT product_id, category,
           count(DISTINCT order_id) FILTER (lower(status) = 'completed') AS completed_orders,
           count(DISTINCT order_id) FILTER (lower(status) = 'returned') AS returned_orders,
           count(DISTINCT order_id) FILTER (lower(status) = 'cancelled') AS cancelled_orders,
           coalesce(sum(subtotal) FILTER (lower(status) <> 'completed'), 0)::DECIMAL(18, 2) AS lost_revenue
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE lower(status) IN ('completed', 'returned', 'cancelled')
    GROUP BY ALL
)
SELECT *, returned_orders / nullif(completed_orders + returned_orders, 0) AS return_rate,
       sum(returned_orders) OVER peers / nullif(sum(completed_orders + returned_orders) OVER peers, 0)
           AS category_return_rate
FROM outcomes
WINDOW peers AS (PARTITION BY category)
