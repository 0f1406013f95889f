-- Per sales channel, sets of 1 to 3 articles in at least max(2, ceil(N_c/1000)) day baskets.
WITH t AS (SELECT DISTINCT sales_channel_id, t_dat, customer_id, item FROM (SELECT t_dat, customer_id, article_id AS item, sales_channel_id FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL AND sales_channel_id IS NOT NULL) x WHERE item IS NOT NULL),
nb AS (SELECT sales_channel_id, count(*) AS n FROM (SELECT DISTINCT sales_channel_id, t_dat, customer_id FROM (SELECT t_dat, customer_id, article_id AS item, sales_channel_id FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL AND sales_channel_id IS NOT NULL) y) z GROUP BY sales_channel_id),
th AS (SELECT sales_channel_id, greatest(2, (n + 999) // 1000) AS s FROM nb),
l1 AS (SELECT a.sales_channel_id, 1 AS k, [a.item] AS items, count(*) AS support FROM t a GROUP BY a.sales_channel_id, a.item),
l2 AS (SELECT a.sales_channel_id, 2 AS k, [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.sales_channel_id = a.sales_channel_id AND b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item GROUP BY a.sales_channel_id, a.item, b.item),
l3 AS (SELECT a.sales_channel_id, 3 AS k, [a.item, b.item, c.item] AS items, count(*) AS support FROM t a JOIN t b ON b.sales_channel_id = a.sales_channel_id AND b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item JOIN t c ON c.sales_channel_id = a.sales_channel_id AND c.t_dat = a.t_dat AND c.customer_id = a.customer_id AND c.item > b.item GROUP BY a.sales_channel_id, a.item, b.item, c.item)
SELECT l.sales_channel_id, CAST(l.k AS INTEGER) AS k, l.items, l.support
FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3) l JOIN th ON l.sales_channel_id = th.sales_channel_id
WHERE l.support >= th.s
