-- Sets of 1 to 3 articles in at least max(2, ceil(N/1000)) day baskets, by k-way self-join.
WITH t AS (SELECT DISTINCT t_dat, customer_id, item FROM (SELECT t_dat, customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL) x WHERE item IS NOT NULL),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT t_dat, customer_id FROM (SELECT t_dat, customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL) y) z),
th AS (SELECT greatest(2, (n + 999) // 1000) AS s FROM nb),
l1 AS (SELECT 1 AS k, [a.item] AS items, count(*) AS support FROM t a GROUP BY a.item),
l2 AS (SELECT 2 AS k, [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item GROUP BY a.item, b.item),
l3 AS (SELECT 3 AS k, [a.item, b.item, c.item] AS items, count(*) AS support FROM t a JOIN t b ON b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item JOIN t c ON c.t_dat = a.t_dat AND c.customer_id = a.customer_id AND c.item > b.item GROUP BY a.item, b.item, c.item)
SELECT CAST(l.k AS INTEGER) AS k, l.items, l.support
FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3) l JOIN th ON TRUE
WHERE l.support >= th.s
