-- Ordered pairs of articles that enough customers buy 1 to 28 days apart.
WITH t AS (SELECT DISTINCT customer_id, t_dat, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL),
c AS (SELECT count(DISTINCT customer_id) AS n FROM t),
n AS (SELECT item, count(DISTINCT customer_id) AS buyers FROM t GROUP BY item),
f AS (SELECT DISTINCT a.customer_id, a.item AS first_item, b.item AS next_item FROM t a JOIN t b ON b.customer_id = a.customer_id AND b.item <> a.item AND b.t_dat - a.t_dat BETWEEN 1 AND 28)
SELECT first_item, next_item, count(*) AS support, count(*) / any_value(buyers) AS confidence
FROM f JOIN n ON n.item = first_item GROUP BY first_item, next_item HAVING count(*) >= (SELECT greatest(2, (n + 199) // 200) FROM c)
