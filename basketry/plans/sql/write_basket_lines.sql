-- Day baskets as text lines YYYY-MM-DD_customer,item,...
SELECT strftime(t_dat, '%Y-%m-%d') || '_' || customer_id || ',' || array_to_string(list_sort(list(article_id)), ',') AS line
FROM purchases WHERE customer_id IS NOT NULL AND article_id IS NOT NULL
GROUP BY t_dat, customer_id
