WITH windowed AS (
    SELECT created_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, product_id, quantity
    FROM (SELECT DISTINCT * FROM order_item_feed)
    WHERE product_id IS NOT NULL AND quantity > 0 AND received_at <= created_at + INTERVAL 168 HOUR
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC, product_id)::INTEGER AS product_rank,
       product_id, sum(quantity)::BIGINT AS units
FROM windowed
GROUP BY window_start, product_id
QUALIFY product_rank <= 5
