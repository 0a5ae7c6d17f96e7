WITH members AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND product_id IS NOT NULL
), totals AS (
    SELECT count(DISTINCT order_id) AS everything, greatest(5, (everything + 99999) // 100000) AS needed FROM members
), twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM members a JOIN members b USING (order_id) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= (SELECT needed FROM totals)
), threes AS (
    SELECT order_id, list_append(twos.ids, product_id) AS grown
    FROM twos JOIN members USING (order_id) WHERE twos.ids[2] < product_id
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM totals)
), fours AS (
    SELECT order_id, list_append(grown, product_id) AS ids
    FROM threes JOIN members USING (order_id) WHERE grown[3] < product_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= (SELECT needed FROM totals)
)
SELECT ids[1] AS product_1, ids[2] AS product_2, ids[3] AS product_3, ids[4] AS product_4,
       len(ids)::INTEGER AS bundle_size, count(*) AS baskets, count(*) / (SELECT everything FROM totals) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
