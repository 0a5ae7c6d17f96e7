WITH items AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(DISTINCT item_id) AS repeated_item,
           count(*) FILTER (o.order_id IS NULL) AS unknown_order,
           count(*) FILTER (p.product_id IS NULL) AS unknown_product,
           count(*) FILTER (quantity <= 0) AS nonpositive_quantity,
           count(*) FILTER (subtotal <> quantity * unit_price) AS subtotal_mismatch
    FROM shop_order_items LEFT JOIN shop_orders o USING (order_id) LEFT JOIN shop_products p USING (product_id)
), orders AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (c.customer_id IS NULL) AS unknown_customer,
           count(*) FILTER (order_date IS NULL) AS missing_date,
           count(*) FILTER (coalesce(status, '') NOT IN ('completed', 'returned', 'cancelled')) AS unexpected_status,
           count(*) FILTER (i.order_id IS NULL) AS no_items
    FROM shop_orders
    LEFT JOIN shop_customers c USING (customer_id)
    LEFT JOIN (SELECT DISTINCT order_id FROM shop_order_items) i USING (order_id)
), products AS (
    SELECT count(*) AS checked_rows, count(*) FILTER (coalesce(price, 0) <= 0) AS unusable_price FROM shop_products
)
SELECT rule_name, checked_rows, failed_rows
FROM (
    UNPIVOT (FROM items UNION ALL BY NAME FROM orders UNION ALL BY NAME FROM products)
    ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule_name VALUE failed_rows
)
