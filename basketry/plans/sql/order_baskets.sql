-- Day baskets ranked by the text key YYYY-MM-DD,customer (code-point order).
WITH b AS (SELECT t_dat, customer_id, list_sort(list(article_id)) AS items
           FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL GROUP BY t_dat, customer_id)
SELECT CAST(row_number() OVER (ORDER BY strftime(t_dat, '%Y-%m-%d') || ',' || customer_id COLLATE "C") AS BIGINT) AS ordinal,
       t_dat, customer_id, items
FROM b
