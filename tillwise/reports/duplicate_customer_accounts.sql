WITH purchases AS (
    SELECT order_id, customer_id, order_date, coalesce(sum(subtotal), 0) AS revenue
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
), addressed AS (
    SELECT customer_id, trim(lower(email), ' ') AS address, max(order_date) AS last_order_date
    FROM shop_customers LEFT JOIN purchases USING (customer_id)
    WHERE contains(email, '@')
    GROUP BY ALL
)
SELECT customer_id, min(customer_id) OVER owner AS primary_customer_id, count(*) OVER owner AS accounts,
       last_order_date, max(last_order_date) OVER owner AS owner_last_order_date,
       coalesce(DATE '2024-12-31' - last_order_date > 180
                AND DATE '2024-12-31' - owner_last_order_date <= 180, false) AS falsely_churned
FROM addressed
WINDOW owner AS (PARTITION BY address)
QUALIFY accounts > 1
