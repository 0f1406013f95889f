-- Sets of 1 to 4 skewed item codes in at least floor((25N + 999)/1000) orders.
WITH t AS (SELECT DISTINCT l_orderkey, item FROM (SELECT l_orderkey, CAST(200 // (l_partkey % 200 + 1) AS BIGINT) AS item FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_partkey >= 0) x WHERE item IS NOT NULL),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT l_orderkey FROM (SELECT l_orderkey, CAST(200 // (l_partkey % 200 + 1) AS BIGINT) AS item FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_partkey >= 0) y) z),
th AS (SELECT (n * 25 + 999) // 1000 AS s FROM nb),
l1 AS (SELECT 1 AS k, [a.item] AS items, count(*) AS support FROM t a GROUP BY a.item),
l2 AS (SELECT 2 AS k, [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.l_orderkey = a.l_orderkey AND b.item > a.item GROUP BY a.item, b.item),
l3 AS (SELECT 3 AS k, [a.item, b.item, c.item] AS items, count(*) AS support FROM t a JOIN t b ON b.l_orderkey = a.l_orderkey AND b.item > a.item JOIN t c ON c.l_orderkey = a.l_orderkey AND c.item > b.item GROUP BY a.item, b.item, c.item),
l4 AS (SELECT 4 AS k, [a.item, b.item, c.item, d.item] AS items, count(*) AS support FROM t a JOIN t b ON b.l_orderkey = a.l_orderkey AND b.item > a.item JOIN t c ON c.l_orderkey = a.l_orderkey AND c.item > b.item JOIN t d ON d.l_orderkey = a.l_orderkey AND d.item > c.item GROUP BY a.item, b.item, c.item, d.item)
SELECT CAST(l.k AS INTEGER) AS k, l.items, l.support
FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3 UNION ALL SELECT * FROM l4) l JOIN th ON TRUE
WHERE l.support >= th.s
