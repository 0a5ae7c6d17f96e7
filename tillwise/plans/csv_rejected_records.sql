-- A layout's kinds are, per column: i integer, m money, d date, t text.
WITH layouts (dataset, header, kinds) AS (
    VALUES ('customers', 'customer_id,name,email,country,segment,signup_date,age', 'ittttdi'),
           ('products', 'product_id,name,category,price,cost,stock', 'ittmmi'),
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
)
SELECT line_id, dataset, file_name, raw_line, reason,
       if(reason = 'bad_value', string_split(header, ',')[bad_column], NULL) AS column_name
FROM records
WHERE reason IS NOT NULL
