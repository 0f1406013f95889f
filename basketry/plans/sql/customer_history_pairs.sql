-- Sets of 1 or 2 articles held by at least max(2, ceil(N/200)) customer histories.
WITH t AS (SELECT DISTINCT customer_id, item FROM (SELECT customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL) x WHERE item IS NOT NULL),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id FROM (SELECT customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL) y) z),
th AS (SELECT greatest(2, (n + 199) // 200) AS s FROM nb),
l1 AS (SELECT 1 AS k, [a.item] AS items, count(*) AS support FROM t a GROUP BY a.item),
l2 AS (SELECT 2 AS k, [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.customer_id = a.customer_id AND b.item > a.item GROUP BY a.item, b.item)
SELECT CAST(l.k AS INTEGER) AS k, l.items, l.support
FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2) l JOIN th ON TRUE
WHERE l.support >= th.s
