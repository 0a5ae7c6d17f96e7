WITH moves AS (
    SELECT order_id, lower(lag(status) OVER history) AS from_status, lower(status) AS to_status,
           epoch_us(changed_at) - epoch_us(lag(changed_at) OVER history) AS microseconds,
           received_at < lag(received_at) OVER history AS overtook
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       median(microseconds) / 1e6 AS median_wait_seconds, max(microseconds) / 1e6 AS max_wait_seconds,
       count(*) FILTER (overtook) AS out_of_order
FROM moves
WHERE microseconds IS NOT NULL
GROUP BY from_status, to_status
