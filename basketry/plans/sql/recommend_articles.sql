-- The twelve best new articles of each customer by the confidence of frequent pairs.
WITH t AS (SELECT DISTINCT t_dat, customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT t_dat, customer_id FROM t) b),
s AS (SELECT item, count(*) AS support FROM t GROUP BY item),
p AS (SELECT x.item AS a, y.item AS b, count(*) AS support FROM t x JOIN t y ON y.t_dat = x.t_dat AND y.customer_id = x.customer_id AND y.item <> x.item GROUP BY ALL),
r AS (SELECT a, b, p.support / s.support AS score FROM p JOIN s ON s.item = a, nb WHERE p.support >= greatest(2, (n + 999) // 1000)),
o AS (SELECT DISTINCT customer_id, item FROM t),
c AS (SELECT o.customer_id, r.b AS item, max(score) AS score FROM o JOIN r ON r.a = o.item GROUP BY ALL),
k AS (SELECT c.*, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item) AS rank FROM c ANTI JOIN o USING (customer_id, item))
SELECT customer_id, rank, item AS article_id, score FROM k WHERE rank <= 12
