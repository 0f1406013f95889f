-- Day baskets: every article of one (t_dat, customer_id) ascending, repeats kept.
SELECT t_dat, customer_id, list_sort(list(article_id)) AS items, CAST(count(*) AS INTEGER) AS n_items
FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL
GROUP BY t_dat, customer_id
