WITH cells (table_name, id, texts, others) AS (
    SELECT 'customers', customer_id, [name, email, country, segment],
           [customer_id::VARCHAR, signup_date::VARCHAR, age::VARCHAR]
    FROM shop_customers
    UNION ALL
    SELECT 'products', product_id, [name, category],
           [product_id::VARCHAR, price::VARCHAR, cost::VARCHAR, stock::VARCHAR]
    FROM shop_products
    UNION ALL
    SELECT 'orders', order_id, [status, shipping_country],
           [order_id::VARCHAR, customer_id::VARCHAR, order_date::VARCHAR]
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', item_id, []::VARCHAR[],
           [item_id::VARCHAR, order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR,
            unit_price::VARCHAR, subtotal::VARCHAR]
    FROM shop_order_items
), names AS (
    SELECT unnest(['customers', 'products', 'orders', 'order_items']) AS table_name
)
SELECT table_name, count(texts) AS row_count,
       coalesce(sum(len([x FOR x IN texts || others IF coalesce(x, '') = ''])), 0)::BIGINT AS empty_fields,
       coalesce(sum(list_sum([length(x) FOR x IN texts])), 0)::BIGINT AS text_chars
FROM names LEFT JOIN cells USING (table_name)
GROUP BY table_name
