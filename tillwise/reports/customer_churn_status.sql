SELECT customer_id, name, segment, country, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS total_orders, sum(subtotal)::DECIMAL(18, 2) AS total_spent,
       (DATE '2024-12-31' - max(order_date))::INTEGER AS days_since_order,
       if(days_since_order > 180, 'Churned', 'Active') AS churn_status
FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
GROUP BY customer_id, name, segment, country
ORDER BY days_since_order DESC NULLS FIRST, customer_id
