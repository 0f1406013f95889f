-- Day baskets that gained rows loaded at or after 2026-06-01, with their full items.
WITH r AS (SELECT t_dat, customer_id, article_id, ingested_at >= TIMESTAMP '2026-06-01 00:00:00' AS late
           FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL)
SELECT t_dat, customer_id, list_sort(list(article_id)) AS items,
       count(*) FILTER (WHERE NOT late) = 0 AS is_new, count(*) FILTER (WHERE late) AS n_late
FROM r GROUP BY t_dat, customer_id
HAVING count(*) FILTER (WHERE late) > 0
