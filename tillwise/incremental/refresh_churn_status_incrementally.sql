WITH current_orders AS (
    SELECT order_id, customer_id, order_date, status, shipping_country, update_id
    FROM (FROM shop_orders UNION ALL BY NAME FROM order_updates)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), current_items AS (
    SELECT item_id, order_id, subtotal FROM shop_order_items ANTI JOIN order_item_feed USING (item_id)
    UNION ALL
    SELECT DISTINCT item_id, order_id, subtotal FROM order_item_feed
), totals AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum(subtotal) AS spend, max(order_date) AS last_order_date
    FROM current_orders LEFT JOIN current_items USING (order_id)
    WHERE lower(status) = 'completed'
    GROUP BY customer_id
), exported AS (
    SELECT customer_id, max(order_date) AS last_exported FROM shop_orders WHERE lower(status) = 'completed' GROUP BY ALL
)
SELECT customer_id, coalesce(orders, 0) AS total_orders, spend::DECIMAL(18, 2) AS total_spent, last_order_date,
       coalesce(DATE '2024-12-31' - last_exported > 180, false) AS was_churned,
       coalesce(DATE '2025-03-31' - last_order_date > 180, false) AS is_churned
FROM shop_customers LEFT JOIN totals USING (customer_id) LEFT JOIN exported USING (customer_id)
