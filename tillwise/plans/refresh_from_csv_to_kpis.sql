-- A layout's kinds are, per column: i integer, m money, d date, t text.
WITH layouts (dataset, header, kinds) AS (
    VALUES ('customers', 'customer_id,name,email,country,segment,signup_date,age', 'ittttdi'),
           ('orders', 'order_id,customer_id,order_date,status,shipping_country', 'iidtt'),
           ('order_items', 'item_id,order_id,product_id,quantity,unit_price,subtotal', 'iiiimm')
), split AS (
    SELECT *,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM csv_lines JOIN layouts USING (dataset)
    WHERE raw_line NOT IN ('', header)
), records AS (
    SELECT *,
           list_position([f[n] IS NULL OR CASE kinds[n]
               WHEN 'i' THEN regexp_full_match(f[n], '-?[0-9]+') AND TRY_CAST(f[n] AS BIGINT) IS NOT NULL
               WHEN 'm' THEN regexp_full_match(f[n], '-?0*[0-9]{1,16}(\.[0-9][0-9]?)?')
               WHEN 'd' THEN regexp_full_match(f[n], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             AND coalesce(year(TRY_CAST(f[n] AS DATE)), 0) > 0
               ELSE true END FOR n IN range(1, len(kinds) + 1)], false) AS bad_column,
           CASE WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN 'quoting'
                WHEN len(f) <> len(kinds) THEN 'field_count'
                WHEN f[1] IS NULL THEN 'missing_id'
                WHEN bad_column > 0 THEN 'bad_value' END AS reason
    FROM split
), loaded_customers AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS customer_id, f[4] AS country, f[5] AS segment, TRY_CAST(f[7] AS BIGINT) AS age
    FROM records WHERE reason IS NULL AND dataset = 'customers'
), loaded_orders AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS order_id, TRY_CAST(f[2] AS BIGINT) AS customer_id,
           TRY_CAST(f[3] AS DATE) AS order_date, f[4] AS status
    FROM records WHERE reason IS NULL AND dataset = 'orders'
), loaded_items AS (
    SELECT TRY_CAST(f[2] AS BIGINT) AS order_id, TRY_CAST(f[6] AS DECIMAL(18, 2)) AS subtotal
    FROM records WHERE reason IS NULL AND dataset = 'order_items'
), months AS (
    SELECT sum(subtotal) AS revenue, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
    FROM loaded_orders LEFT JOIN loaded_items USING (order_id)
    WHERE lower(status) = 'completed'
    GROUP BY strftime(order_date, '%Y-%m')
), buyers AS (
    SELECT if(DATE '2024-12-31' - max(order_date) > 180, 1, 0) AS churned
    FROM loaded_customers JOIN loaded_orders USING (customer_id) JOIN loaded_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY customer_id, segment, country, age
)
SELECT coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS total_revenue, coalesce(sum(orders), 0)::BIGINT AS total_orders,
       max(customers) AS active_customers, (SELECT count(*) FROM buyers) AS scored_customers,
       (SELECT 100 * sum(churned) / nullif(count(*), 0) FROM buyers) AS churn_rate
FROM months
