WITH buyers AS (
    SELECT count(DISTINCT order_id) AS orders, if(DATE '2024-12-31' - max(order_date) > 180, 1, 0) AS churned
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY customer_id
), counts AS (
    SELECT label,
           (SELECT count(*) FROM buyers WHERE churned = class) AS support,
           (SELECT count(*) FROM buyers WHERE (orders = 1)::INTEGER = class) AS predicted,
           (SELECT count(*) FROM buyers WHERE churned = class AND (orders = 1)::INTEGER = class) AS correct
    FROM (VALUES ('Active', 0), ('Churned', 1)) AS names (label, class)
), classes AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p, coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f
    FROM counts
)
SELECT label, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(correct) / greatest(sum(support), 1), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * support) / greatest(sum(support), 1), sum(r * support) / greatest(sum(support), 1),
       sum(f * support) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes
