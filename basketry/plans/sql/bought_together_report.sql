-- Frequent article pairs with catalogue names and their share of the day baskets.
WITH t AS (SELECT DISTINCT t_dat, customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT t_dat, customer_id FROM t)),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS support
      FROM t a JOIN t b ON b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item
      GROUP BY a.item, b.item HAVING count(*) >= (SELECT greatest(2, (n + 999) // 1000) FROM n))
SELECT p.item_a, p.item_b, x.prod_name AS name_a, y.prod_name AS name_b, p.support,
       CAST(p.support AS DOUBLE) / (SELECT n FROM n) AS share
FROM p LEFT JOIN articles x ON x.article_id = p.item_a LEFT JOIN articles y ON y.article_id = p.item_b
