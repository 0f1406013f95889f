WITH held AS (
  SELECT DISTINCT t_dat, customer_id, article_id FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL
), total AS (
  SELECT count(DISTINCT (t_dat, customer_id)) AS n FROM held
), single AS (
  SELECT article_id, count(*) AS support FROM held GROUP BY ALL
), together AS (
  SELECT a.article_id AS a, b.article_id AS b, count(*) AS support
  FROM held a JOIN held b ON a.t_dat = b.t_dat AND a.customer_id = b.customer_id AND a.article_id < b.article_id
  GROUP BY ALL
)
SELECT x.article_id AS article_a, y.article_id AS article_b, coalesce(t.support, 0) AS support,
  x.support * y.support / n AS expected
FROM total, single x JOIN single y ON x.article_id < y.article_id
LEFT JOIN together t ON t.a = x.article_id AND t.b = y.article_id
WHERE x.support * y.support >= 20 * n AND 2 * coalesce(t.support, 0) * n <= x.support * y.support
