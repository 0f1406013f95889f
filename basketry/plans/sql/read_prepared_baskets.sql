-- Day baskets as id-less item lists and their lengths.
SELECT list_sort(list(article_id)) AS items, CAST(count(*) AS INTEGER) AS n
FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL
GROUP BY t_dat, customer_id
