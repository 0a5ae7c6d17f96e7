SELECT order_id, customer_id, order_date, status, shipping_country, update_id AS last_update_id
FROM (FROM shop_orders UNION ALL BY NAME FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
