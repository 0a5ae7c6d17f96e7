WITH sales AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS day, sum(quantity) AS units, sum(subtotal) AS amount
    FROM shop_orders JOIN shop_order_items USING (order_id) SEMI JOIN shop_products USING (product_id)
    WHERE status = 'completed' AND order_date IS NOT NULL AND quantity IS NOT NULL AND subtotal IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT day, category, coalesce(now.amount, 0) AS r1, coalesce(earlier.amount, 0) AS r0,
           if(now.units > 0 AND earlier.units > 0,
              round((now.units - earlier.units) * (1000 * r0)::BIGINT // earlier.units * 0.001, 2), NULL) AS volume
    FROM sales now
    FULL JOIN (SELECT * REPLACE ((day + INTERVAL 1 MONTH)::DATE AS day) FROM sales) earlier USING (product_id, day)
    JOIN shop_products USING (product_id)
    WHERE day <= (SELECT max(day) FROM sales)
)
SELECT strftime(day, '%Y-%m') AS month, category, sum(r1)::DECIMAL(18, 2) AS revenue,
       sum(r0)::DECIMAL(18, 2) AS prev_month_revenue, coalesce(sum(volume), 0)::DECIMAL(18, 2) AS volume_effect,
       coalesce(sum(r1 - r0 - volume), 0)::DECIMAL(18, 2) AS price_effect,
       coalesce(sum(r1 - r0) FILTER (volume IS NULL), 0)::DECIMAL(18, 2) AS assortment_effect
FROM compared
GROUP BY day, category
