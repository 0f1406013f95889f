-- Every pair of different articles of each day basket.
WITH t AS (SELECT DISTINCT t_dat, customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL)
SELECT a.t_dat, a.customer_id, [a.item, b.item] AS items
FROM t a JOIN t b ON b.t_dat = a.t_dat AND b.customer_id = a.customer_id AND b.item > a.item
