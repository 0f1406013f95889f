-- Per month, sets of 1 or 2 articles in at least max(2, ceil(N_m/500)) day baskets.
WITH t AS (SELECT DISTINCT month, t_dat, customer_id, item FROM (SELECT t_dat, customer_id, article_id AS item, date_trunc('month', t_dat)::DATE AS month FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL) x WHERE item IS NOT NULL),
nb AS (SELECT month, count(*) AS n FROM (SELECT DISTINCT month, t_dat, customer_id FROM (SELECT t_dat, customer_id, article_id AS item, date_trunc('month', t_dat)::DATE AS month FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL) y) z GROUP BY month),
th AS (SELECT month, greatest(2, (n + 499) // 500) AS s FROM nb),
l1 AS (SELECT a.month, 1 AS k, [a.item] AS items, count(*) AS support FROM t a GROUP BY a.month, a.item),
l2 AS (SELECT a.month, 2 AS k, [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.month = a.month AND b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item GROUP BY a.month, a.item, b.item)
SELECT l.month, CAST(l.k AS INTEGER) AS k, l.items, l.support
FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2) l JOIN th ON l.month = th.month
WHERE l.support >= th.s
