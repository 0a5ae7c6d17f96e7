WITH spellings AS (
    SELECT label, nullif(trim(text, ' '), '') AS spelling, count(*) AS uses
    FROM (SELECT 'country' AS label, country AS text FROM shop_customers UNION ALL SELECT 'segment', segment FROM shop_customers
          UNION ALL SELECT 'category', category FROM shop_products UNION ALL SELECT 'shipping', shipping_country FROM shop_orders)
    GROUP BY ALL
), usual AS (
    SELECT label, spelling FROM spellings WHERE spelling IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY label, lower(spelling) ORDER BY uses DESC, spelling) = 1
), clean_orders AS (
    FROM shop_orders WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM shop_customers)
), clean AS (
    SELECT 'customers' AS table_name, country AS one, segment AS other, NULL::DECIMAL(18, 2) AS amount,
           country IS NOT NULL AND country NOT IN (SELECT spelling FROM usual WHERE label = 'country')
           OR segment IS NOT NULL AND segment NOT IN (SELECT spelling FROM usual WHERE label = 'segment') AS repaired
    FROM shop_customers
    UNION ALL
    SELECT 'products', category, NULL, NULL,
           category IS NOT NULL AND category NOT IN (SELECT spelling FROM usual WHERE label = 'category')
    FROM shop_products
    UNION ALL
    SELECT 'orders', status, shipping_country, NULL, status IS DISTINCT FROM nullif(lower(trim(status, ' ')), '')
           OR shipping_country IS NOT NULL AND shipping_country NOT IN (SELECT spelling FROM usual WHERE label = 'shipping')
    FROM clean_orders
    UNION ALL
    SELECT 'order_items', NULL, NULL, subtotal, false
    FROM (SELECT DISTINCT * FROM shop_order_items) SEMI JOIN clean_orders USING (order_id) SEMI JOIN shop_products USING (product_id)
), inputs AS (
    SELECT 'customers' AS table_name, count(*) AS given, count(*) AS single FROM shop_customers
    UNION ALL SELECT 'products', count(*), count(*) FROM shop_products
    UNION ALL SELECT 'orders', count(*), count(*) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT item_id) FROM shop_order_items
)
SELECT table_name, given - single AS repeated_rows, single - count(repaired) AS quarantined_rows, count(repaired) AS clean_rows,
       count(*) FILTER (repaired) AS repaired_rows,
       count(DISTINCT nullif(lower(trim(one, ' ')), '')) + count(DISTINCT nullif(lower(trim(other, ' ')), '')) AS label_values,
       sum(amount)::DECIMAL(18, 2) AS clean_amount
FROM inputs LEFT JOIN clean USING (table_name)
GROUP BY table_name, given, single
