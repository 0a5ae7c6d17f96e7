WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'completed'
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members
), links AS (
    SELECT a.product_id, b.product_id AS other
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
    HAVING count(*) >= 3 AND 20 * count(*) >= a.baskets + b.baskets - count(*)
), reach (product_id, relative) AS (
    SELECT product_id, product_id FROM shop_products
    UNION
    SELECT reach.product_id, other FROM reach JOIN links ON links.product_id = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.product_id = reach.product_id) AS links
FROM reach
GROUP BY product_id
