WITH kept AS (
  SELECT * FROM purchases
  WHERE customer_id IS NOT NULL AND article_id IS NOT NULL AND price IS NOT NULL AND isfinite(price)
), days AS (
  SELECT article_id, t_dat, min(price) AS price FROM kept GROUP BY ALL
), changes AS (
  SELECT d.article_id, d.t_dat,
    CASE WHEN d.price < e.price THEN 'cut' WHEN d.price > e.price THEN 'rise' ELSE 'same' END AS change
  FROM days d JOIN days e ON e.article_id = d.article_id
    AND e.t_dat = (SELECT max(x.t_dat) FROM days x WHERE x.article_id = d.article_id AND x.t_dat < d.t_dat)
)
SELECT c.article_id, c.change, count(DISTINCT c.t_dat) AS n_days, count(DISTINCT (k.t_dat, k.customer_id)) AS n_baskets,
  count(DISTINCT (k.t_dat, k.customer_id)) FILTER (EXISTS (
    SELECT 1 FROM kept o WHERE o.t_dat = k.t_dat AND o.customer_id = k.customer_id AND o.article_id <> k.article_id)) AS n_with_others
FROM changes c JOIN kept k ON k.article_id = c.article_id AND k.t_dat = c.t_dat
GROUP BY ALL
