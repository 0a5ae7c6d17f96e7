WITH spenders AS (
    SELECT segment, coalesce(sum(subtotal), 0) AS spend,
           (1 + 10 * (rank() OVER (ORDER BY spend DESC) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY customer_id, segment
)
SELECT segment, decile, count(*) AS buyers, sum(spend)::DECIMAL(18, 2) AS revenue,
       buyers / sum(buyers) OVER (PARTITION BY segment) AS segment_share
FROM spenders
GROUP BY segment, decile
