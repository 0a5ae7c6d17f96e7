WITH buyers AS (
    SELECT count(DISTINCT order_id) AS orders, if(DATE '2024-12-31' - max(order_date) > 180, 1, 0) AS churned
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY customer_id
), classes AS (
    SELECT churned, count(*) AS buyers, sum(count(*)) OVER () AS everyone, (everyone + 4) // 5 AS places,
           places * count(*) // everyone AS whole, places * count(*) % everyone AS remainder
    FROM buyers
    GROUP BY churned
), split AS (
    SELECT churned, buyers, buyers / everyone AS share,
           if(row_number() OVER (ORDER BY remainder DESC, churned) <= places - sum(whole) OVER (),
              whole + 1, whole)::BIGINT AS test_rows,
           buyers - test_rows AS train_rows
    FROM classes
)
SELECT *, sum(train_rows) OVER () / nullif(train_rows * count(*) FILTER (train_rows > 0) OVER (), 0) AS weight
FROM split
