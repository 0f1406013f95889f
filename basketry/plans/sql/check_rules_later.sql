-- Pair rules of the baskets before June 2026 with their confidence in the baskets since.
WITH t AS (SELECT DISTINCT t_dat, customer_id, article_id AS item FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT t_dat, customer_id FROM t WHERE t_dat < DATE '2026-06-01') b),
s AS (SELECT item, count(*) FILTER (t_dat < DATE '2026-06-01') AS old, count(*) FILTER (t_dat >= DATE '2026-06-01') AS new FROM t GROUP BY item),
p AS (SELECT x.item AS a, y.item AS b, count(*) FILTER (x.t_dat < DATE '2026-06-01') AS old, count(*) FILTER (x.t_dat >= DATE '2026-06-01') AS new FROM t x JOIN t y ON y.t_dat = x.t_dat AND y.customer_id = x.customer_id AND y.item <> x.item GROUP BY ALL)
SELECT a AS antecedent, b AS consequent, p.old / s.old AS old_confidence, s.new AS n_new, CASE WHEN s.new > 0 THEN p.new / s.new END AS new_confidence
FROM p JOIN s ON s.item = a, nb WHERE p.old >= greatest(2, (n + 999) // 1000)
