-- Articles linked by frequent pairs of lift 2 or more; groups by following the links from every article.
WITH RECURSIVE t AS (SELECT DISTINCT t_dat, customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL),
nb AS (SELECT count(*)::HUGEINT AS n FROM (SELECT DISTINCT t_dat, customer_id FROM t) b),
s AS (SELECT item, count(*)::HUGEINT AS support FROM t GROUP BY item),
p AS (SELECT x.item AS a, y.item AS b, count(*)::HUGEINT AS support FROM t x JOIN t y ON y.t_dat = x.t_dat AND y.customer_id = x.customer_id AND y.item <> x.item GROUP BY ALL),
l AS (SELECT a, b FROM p JOIN s sa ON sa.item = a JOIN s sb ON sb.item = b, nb WHERE p.support >= greatest(2, (n + 999) // 1000) AND p.support * n >= 2 * sa.support * sb.support),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b)
SELECT a AS article_id, min(b) AS group_id, count(*) AS group_size FROM r GROUP BY a
