WITH latest AS (
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), current_items AS (
    SELECT item_id, order_id, subtotal FROM shop_order_items ANTI JOIN order_item_feed USING (item_id)
    UNION ALL
    SELECT DISTINCT item_id, order_id, subtotal FROM order_item_feed
)
SELECT lower(status) AS status, shipping_country, count(DISTINCT order_id) AS orders,
       coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS order_value
FROM latest LEFT JOIN current_items USING (order_id)
GROUP BY 1, 2
