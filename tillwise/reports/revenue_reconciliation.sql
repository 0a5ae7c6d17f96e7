WITH lines AS (
    SELECT strftime(order_date, '%Y-%m') AS month, order_id, item_id, subtotal, status = 'completed' AS exact,
           c.customer_id IS NULL AS no_customer, p.product_id IS NULL AS no_product,
           row_number() OVER (PARTITION BY item_id) > 1 AS repeated
    FROM shop_orders
    LEFT JOIN shop_order_items USING (order_id)
    LEFT JOIN shop_customers c USING (customer_id)
    LEFT JOIN shop_products p USING (product_id)
    WHERE lower(status) = 'completed'
)
SELECT month, count(DISTINCT order_id) AS mart_orders, coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS mart_revenue,
       count(DISTINCT order_id) FILTER (exact AND item_id IS NOT NULL) AS report_orders,
       coalesce(sum(subtotal) FILTER (exact), 0)::DECIMAL(18, 2) AS report_revenue,
       coalesce(sum(subtotal) FILTER (NOT exact), 0)::DECIMAL(18, 2) AS other_case_revenue,
       coalesce(sum(subtotal) FILTER (exact AND no_customer), 0)::DECIMAL(18, 2) AS no_customer_revenue,
       coalesce(sum(subtotal) FILTER (exact AND no_product), 0)::DECIMAL(18, 2) AS no_product_revenue,
       coalesce(sum(subtotal) FILTER (exact AND repeated), 0)::DECIMAL(18, 2) AS repeated_revenue
FROM lines
GROUP BY month
