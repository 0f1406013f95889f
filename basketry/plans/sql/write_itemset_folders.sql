-- Mined levels (1 to 3 items, support at least 100) as lines items...,support.
WITH t AS (SELECT DISTINCT file_name, line_no, item FROM (SELECT file_name, line_no, unnest(items) AS item FROM (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0)) x WHERE item IS NOT NULL),
nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT file_name, line_no FROM (SELECT file_name, line_no, unnest(items) AS item FROM (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0)) y) z),
th AS (SELECT 100 AS s FROM nb),
l1 AS (SELECT 1 AS k, [a.item] AS items, count(*) AS support FROM t a GROUP BY a.item),
l2 AS (SELECT 2 AS k, [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.file_name = a.file_name AND b.line_no = a.line_no AND b.item > a.item GROUP BY a.item, b.item),
l3 AS (SELECT 3 AS k, [a.item, b.item, c.item] AS items, count(*) AS support FROM t a JOIN t b ON b.file_name = a.file_name AND b.line_no = a.line_no AND b.item > a.item JOIN t c ON c.file_name = a.file_name AND c.line_no = a.line_no AND c.item > b.item GROUP BY a.item, b.item, c.item)
SELECT CAST(l.k AS INTEGER) AS k, array_to_string(list_concat(l.items, [l.support]), ',') AS line
FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3) l JOIN th ON TRUE
WHERE l.support >= th.s
