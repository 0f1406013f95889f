-- Day baskets by their number of distinct articles, with the triples they hold and the largest one.
WITH b AS (SELECT t_dat, customer_id, count(DISTINCT article_id) AS n FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 5 THEN '3-5' WHEN n <= 10 THEN '6-10' WHEN n <= 40 THEN '11-40' ELSE 'over 40' END AS size_band,
             row_number() OVER (PARTITION BY t_dat, size_band ORDER BY n DESC, customer_id) AS place FROM b)
SELECT t_dat, size_band, count(*) AS n_baskets, CAST(sum(n * (n - 1) * (n - 2) // 6) AS BIGINT) AS n_triples,
       CAST(max(n) AS INTEGER) AS max_size, max(customer_id) FILTER (WHERE place = 1) AS top_customer_id
FROM s GROUP BY t_dat, size_band
