-- Rules of the frequent sets of 2 or 3 articles, with confidence and lift from plain counts.
WITH t AS (SELECT DISTINCT t_dat, customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT t_dat, customer_id FROM t) b),
l1 AS (SELECT [item] AS items, count(*) AS support FROM t GROUP BY item),
l2 AS (SELECT [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item GROUP BY a.item, b.item),
l3 AS (SELECT [a.item, b.item, c.item] AS items, count(*) AS support FROM t a JOIN t b ON b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item JOIN t c ON c.t_dat = a.t_dat AND c.customer_id = a.customer_id AND c.item > b.item GROUP BY a.item, b.item, c.item),
f AS (SELECT l.* FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3) l, nb WHERE support >= greatest(2, (n + 999) // 1000)),
r AS (SELECT items, support, unnest(items) AS consequent FROM f WHERE len(items) > 1)
SELECT x.items AS antecedent, r.consequent, r.support, r.support / x.support AS confidence, r.support / x.support * nb.n / y.support AS lift
FROM r JOIN f x ON x.items = [i FOR i IN r.items IF i <> r.consequent] JOIN f y ON y.items = [r.consequent], nb
