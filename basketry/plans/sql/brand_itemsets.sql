-- Sets of 1 to 3 brands in at least floor((35N + 9999)/10000) customer-day baskets.
WITH t AS (SELECT DISTINCT day, cust, item FROM (SELECT CAST(o.o_orderdate AS DATE) AS day, o.o_custkey AS cust, CAST(substr(p.p_brand, 7) AS BIGINT) AS item FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey WHERE o.o_orderdate IS NOT NULL AND o.o_custkey IS NOT NULL AND regexp_full_match(substr(p.p_brand, 7), '[0-9]+')) x WHERE item IS NOT NULL),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT day, cust FROM (SELECT CAST(o.o_orderdate AS DATE) AS day, o.o_custkey AS cust, CAST(substr(p.p_brand, 7) AS BIGINT) AS item FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey WHERE o.o_orderdate IS NOT NULL AND o.o_custkey IS NOT NULL AND regexp_full_match(substr(p.p_brand, 7), '[0-9]+')) y) z),
th AS (SELECT (n * 35 + 9999) // 10000 AS s FROM nb),
l1 AS (SELECT 1 AS k, [a.item] AS items, count(*) AS support FROM t a GROUP BY a.item),
l2 AS (SELECT 2 AS k, [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.day = a.day AND b.cust = a.cust AND b.item > a.item GROUP BY a.item, b.item),
l3 AS (SELECT 3 AS k, [a.item, b.item, c.item] AS items, count(*) AS support FROM t a JOIN t b ON b.day = a.day AND b.cust = a.cust AND b.item > a.item JOIN t c ON c.day = a.day AND c.cust = a.cust AND c.item > b.item GROUP BY a.item, b.item, c.item)
SELECT CAST(l.k AS INTEGER) AS k, l.items, l.support
FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3) l JOIN th ON TRUE
WHERE l.support >= th.s
