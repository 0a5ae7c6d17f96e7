SELECT (SELECT count(*) FROM shop_customers) AS customer_rows,
       (SELECT count(*) FROM shop_products) AS product_rows,
       count(*) AS order_rows,
       (SELECT count(*) FROM shop_order_items) AS item_rows,
       (SELECT coalesce(sum(subtotal), 0) FROM shop_order_items)::DECIMAL(18, 2) AS total_revenue,
       (SELECT round((1000 * coalesce(sum(subtotal), 0))::BIGINT // nullif(count(DISTINCT order_id), 0) * 0.001, 2)
        FROM shop_order_items WHERE order_id IS NOT NULL)::DECIMAL(18, 2) AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM shop_orders
