WITH purchases AS (
    SELECT order_id, customer_id, order_date, coalesce(sum(subtotal), 0) AS revenue
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
), measures AS (
    SELECT customer_id, (DATE '2024-12-31' - max(order_date))::INTEGER AS recency_days, count(*) AS frequency,
           sum(revenue)::DECIMAL(18, 2) AS monetary
    FROM purchases JOIN shop_customers USING (customer_id)
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM measures
