SELECT date_trunc('hour', created_at) AS hour_start, category, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(subtotal)::DECIMAL(18, 2) AS ordered_value,
       count(*) FILTER (received_at > created_at + INTERVAL 1 HOUR) AS late_lines
FROM (SELECT DISTINCT * FROM order_item_feed) LEFT JOIN shop_products USING (product_id)
WHERE received_at <= created_at + INTERVAL 168 HOUR
GROUP BY ALL
