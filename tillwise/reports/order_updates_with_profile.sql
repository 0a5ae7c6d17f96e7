WITH profiles AS (FROM shop_customers UNION ALL BY NAME FROM customer_updates)
SELECT o.update_id, o.order_id, o.customer_id, o.changed_at, p.country, p.segment, p.changed_at AS profile_changed_at
FROM order_updates o
LEFT JOIN profiles p ON p.customer_id = o.customer_id AND coalesce(p.changed_at, '-infinity') <= o.changed_at
QUALIFY row_number() OVER (PARTITION BY o.update_id ORDER BY p.changed_at DESC NULLS LAST, p.update_id DESC) = 1
