-- Support of each run's saved C3 sets in the prepared baskets, kept at max(2, ceil(N/200)).
WITH b AS (SELECT file_name, line_no, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0),
c AS (SELECT DISTINCT run_id, list_sort(list_distinct(list_transform(tok, lambda x: CAST(x AS BIGINT)))) AS items FROM (SELECT run_id, path, line_no, regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 1) AS kind, CAST(regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 2) AS INTEGER) AS k, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM result_lines WHERE regexp_matches(path, '^[^/]+/[KC][0-9]+/part-[^/]*$')) WHERE kind = 'C' AND k = 3),
s AS (SELECT greatest(2, (count(*) + 199) // 200) AS s FROM b)
SELECT c.run_id, c.items, count(*) AS support
FROM c JOIN b ON list_has_all(b.items, c.items)
GROUP BY c.run_id, c.items
HAVING count(*) >= (SELECT s FROM s)
