WITH lines AS (
    SELECT DISTINCT * FROM order_item_feed WHERE received_at <= created_at + INTERVAL 168 HOUR
), updates AS (
    SELECT DISTINCT * FROM order_updates WHERE received_at <= changed_at + INTERVAL 168 HOUR
)
SELECT item_id, l.order_id, created_at, count(update_id) OVER (PARTITION BY item_id) AS matching_updates,
       update_id AS first_update_id, customer_id
FROM lines l
LEFT JOIN updates u
    ON u.order_id = l.order_id AND changed_at BETWEEN created_at - INTERVAL 1 HOUR AND created_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at, update_id) = 1
