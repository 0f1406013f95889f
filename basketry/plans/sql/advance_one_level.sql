-- Per run, triples whose three pairs are in its saved K2, with support at least 100 in the prepared baskets.
WITH b AS (SELECT file_name, line_no, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0),
l2 AS (SELECT DISTINCT run_id, items FROM (SELECT run_id, k, list_transform(tok[1:k], lambda x: CAST(x AS BIGINT)) AS items, CAST(tok[-1] AS BIGINT) AS support FROM (SELECT run_id, path, line_no, regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 1) AS kind, CAST(regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 2) AS INTEGER) AS k, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM result_lines WHERE regexp_matches(path, '^[^/]+/[KC][0-9]+/part-[^/]*$')) WHERE kind = 'K') WHERE k = 2),
c3 AS (SELECT DISTINCT x.run_id, [x.items[1], x.items[2], y.items[2]] AS items
       FROM l2 x JOIN l2 y ON y.run_id = x.run_id AND y.items[1] = x.items[1] AND y.items[2] > x.items[2]
       JOIN l2 z ON z.run_id = x.run_id AND z.items = [x.items[2], y.items[2]])
SELECT c3.run_id, c3.items, count(*) AS support
FROM c3 JOIN b ON list_has_all(b.items, c3.items)
GROUP BY c3.run_id, c3.items HAVING count(*) >= 100
