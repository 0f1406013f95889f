WITH catalogue AS (
  SELECT article_id, unnest(list_filter(['A' || article_id, 'P' || product_code, 'D' || department_no], lambda x: x IS NOT NULL)) AS item
  FROM articles
), held AS (
  SELECT DISTINCT t_dat, customer_id, item FROM purchases JOIN catalogue USING (article_id) WHERE customer_id IS NOT NULL
), enough AS (
  SELECT greatest(2, (count(DISTINCT (t_dat, customer_id)) + 999) // 1000) AS least FROM held
), related AS (
  SELECT DISTINCT a.item AS a, b.item AS b FROM catalogue a JOIN catalogue b USING (article_id) WHERE a.item < b.item
), pairs AS (
  SELECT a.t_dat, a.customer_id, a.item AS a, b.item AS b
  FROM held a JOIN held b ON a.t_dat = b.t_dat AND a.customer_id = b.customer_id AND a.item < b.item
  WHERE (a.item, b.item) NOT IN (SELECT (r.a, r.b) FROM related r)
), frequent AS (
  SELECT a, b, count(*) AS support FROM pairs GROUP BY ALL HAVING count(*) >= (SELECT least FROM enough)
), useful AS (
  SELECT p.* FROM pairs p JOIN frequent USING (a, b)
)
SELECT 1 AS k, [item] AS items, count(*) AS support FROM held GROUP BY item HAVING count(*) >= (SELECT least FROM enough)
UNION ALL
SELECT 2, [a, b], support FROM frequent
UNION ALL
SELECT 3, [x.a, x.b, y.b], count(*) FROM useful x
JOIN useful y ON x.t_dat = y.t_dat AND x.customer_id = y.customer_id AND x.a = y.a AND x.b < y.b
JOIN useful z ON x.t_dat = z.t_dat AND x.customer_id = z.customer_id AND z.a = x.b AND z.b = y.b
GROUP BY ALL HAVING count(*) >= (SELECT least FROM enough)
