WITH paid AS (
  SELECT t_dat, customer_id, article_id, sum(CASE WHEN isfinite(price) AND price BETWEEN 0 AND 1000000
    THEN CAST(round(price * 1000000) AS BIGINT) ELSE 0 END) AS paid
  FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL GROUP BY ALL
), sets AS (
  SELECT 2 AS k, [a.article_id, b.article_id] AS items, sum(a.paid + b.paid) AS revenue, count(*) AS support
  FROM paid a JOIN paid b ON a.t_dat = b.t_dat AND a.customer_id = b.customer_id AND a.article_id < b.article_id
  GROUP BY ALL
  UNION ALL
  SELECT 3, [a.article_id, b.article_id, c.article_id], sum(a.paid + b.paid + c.paid), count(*)
  FROM paid a JOIN paid b ON a.t_dat = b.t_dat AND a.customer_id = b.customer_id AND a.article_id < b.article_id
  JOIN paid c ON a.t_dat = c.t_dat AND a.customer_id = c.customer_id AND b.article_id < c.article_id
  GROUP BY ALL
)
SELECT k, items, CAST(revenue AS BIGINT) AS revenue, support FROM sets
WHERE revenue > 0 AND revenue * 1000 >= (SELECT sum(paid) FROM paid)
