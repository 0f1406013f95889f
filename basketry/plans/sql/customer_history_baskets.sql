-- One basket per customer over the whole span, with row and day counts.
SELECT customer_id, list_sort(list(DISTINCT article_id)) AS items, count(*) AS n_rows, count(DISTINCT t_dat) AS n_days
FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL
GROUP BY customer_id
