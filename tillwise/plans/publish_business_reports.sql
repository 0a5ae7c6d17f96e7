WITH lines AS (
    FROM shop_orders JOIN shop_order_items USING (order_id) WHERE status = 'completed'
), bought AS (
    FROM lines JOIN shop_customers USING (customer_id)
), sold AS (
    FROM lines JOIN shop_products USING (product_id)
), report_rows (report, amount) AS (
    SELECT 'sales_overview', sum(subtotal) FROM lines
    UNION ALL SELECT 'sales_by_category', sum(subtotal) FROM sold GROUP BY category
    UNION ALL SELECT 'monthly_sales_trend', sum(subtotal) FROM lines GROUP BY strftime(order_date, '%Y-%m')
    UNION ALL (SELECT 'top_customers', sum(subtotal) FROM bought GROUP BY customer_id
               ORDER BY 2 DESC NULLS FIRST LIMIT 10)
    UNION ALL SELECT 'product_profitability', sum(quantity * (price - cost)) FROM sold GROUP BY product_id
    UNION ALL SELECT 'customer_churn_status', sum(subtotal) FROM bought GROUP BY customer_id
    UNION ALL SELECT 'repeat_vs_one_time', count(*)
              FROM (SELECT count(DISTINCT order_id) > 1 AS repeats FROM lines GROUP BY customer_id) GROUP BY repeats
    UNION ALL SELECT 'sales_by_country', sum(subtotal) FROM bought GROUP BY country
    UNION ALL SELECT 'segment_performance', sum(subtotal) FROM bought GROUP BY segment
    UNION ALL SELECT 'quarterly_segment_sales', sum(subtotal) FROM bought
              GROUP BY date_trunc('quarter', order_date), segment
), names AS (
    SELECT unnest(['sales_overview', 'sales_by_category', 'monthly_sales_trend', 'top_customers',
                   'product_profitability', 'customer_churn_status', 'repeat_vs_one_time', 'sales_by_country',
                   'segment_performance', 'quarterly_segment_sales']) AS report
)
SELECT report, count(report_rows.report) AS row_count, sum(amount)::DECIMAL(18, 2) AS control_total
FROM names LEFT JOIN report_rows USING (report)
GROUP BY report
