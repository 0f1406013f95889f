-- Per customer age band, sets of 1 or 2 articles in at least max(2, ceil(N_b/500)) day baskets.
WITH t AS (SELECT DISTINCT band, t_dat, customer_id, item FROM (SELECT p.t_dat, p.customer_id, p.article_id AS item, CASE WHEN m.age IS NULL THEN 'unknown' WHEN m.age BETWEEN 16 AND 24 THEN '16-24' WHEN m.age BETWEEN 25 AND 34 THEN '25-34' WHEN m.age BETWEEN 35 AND 49 THEN '35-49' WHEN m.age >= 50 THEN '50+' ELSE 'unknown' END AS band FROM purchases p LEFT JOIN members m ON m.customer_id = p.customer_id WHERE p.customer_id IS NOT NULL AND p.article_id IS NOT NULL) x WHERE item IS NOT NULL),
nb AS (SELECT band, count(*) AS n FROM (SELECT DISTINCT band, t_dat, customer_id FROM (SELECT p.t_dat, p.customer_id, p.article_id AS item, CASE WHEN m.age IS NULL THEN 'unknown' WHEN m.age BETWEEN 16 AND 24 THEN '16-24' WHEN m.age BETWEEN 25 AND 34 THEN '25-34' WHEN m.age BETWEEN 35 AND 49 THEN '35-49' WHEN m.age >= 50 THEN '50+' ELSE 'unknown' END AS band FROM purchases p LEFT JOIN members m ON m.customer_id = p.customer_id WHERE p.customer_id IS NOT NULL AND p.article_id IS NOT NULL) y) z GROUP BY band),
th AS (SELECT band, greatest(2, (n + 499) // 500) AS s FROM nb),
l1 AS (SELECT a.band, 1 AS k, [a.item] AS items, count(*) AS support FROM t a GROUP BY a.band, a.item),
l2 AS (SELECT a.band, 2 AS k, [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.band = a.band AND b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item GROUP BY a.band, a.item, b.item)
SELECT l.band, CAST(l.k AS INTEGER) AS k, l.items, l.support
FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2) l JOIN th ON l.band = th.band
WHERE l.support >= th.s
