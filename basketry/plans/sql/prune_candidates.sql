-- Saved candidates of level k >= 2 all of whose (k-1)-subsets are lines of the run's K<k-1>.
WITH lv AS (SELECT run_id, path, line_no, regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 1) AS kind, CAST(regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 2) AS INTEGER) AS k, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM result_lines WHERE regexp_matches(path, '^[^/]+/[KC][0-9]+/part-[^/]*$')),
c AS (SELECT DISTINCT run_id, k, list_sort(list_distinct(list_transform(tok, lambda x: CAST(x AS BIGINT)))) AS items
      FROM lv WHERE kind = 'C' AND k >= 2),
cd AS (SELECT * FROM c WHERE len(items) = k),
l AS (SELECT DISTINCT run_id, k, list_transform(tok[1:k], lambda x: CAST(x AS BIGINT)) AS items FROM lv WHERE kind = 'K'),
sub AS (SELECT cd.run_id, cd.k, cd.items, list_concat(cd.items[1:i - 1], cd.items[i + 1:]) AS sub FROM cd, range(1, k + 1) r(i)),
m AS (SELECT sub.run_id, sub.k, sub.items, l.items AS hit FROM sub LEFT JOIN l ON l.run_id = sub.run_id AND l.k = sub.k - 1 AND l.items = sub.sub)
SELECT run_id, k, items FROM m GROUP BY run_id, k, items HAVING count(hit) = count(*)
