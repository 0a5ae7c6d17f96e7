WITH members AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members
)
SELECT a.product_id, b.product_id AS other_product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER AS pair_rank,
       count(*) AS shared_baskets, count(*) / a.baskets AS confidence,
       confidence / (b.baskets / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY pair_rank <= 5
