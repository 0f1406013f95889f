-- Level one counted per occurrence at 100; levels two and three per basket at 100.
WITH b AS (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0),
o AS (SELECT unnest(items) AS item FROM b),
t AS (SELECT DISTINCT file_name, line_no, unnest(items) AS item FROM b),
l1 AS (SELECT 1 AS k, [item] AS items, count(*) AS support FROM o GROUP BY item),
l2 AS (SELECT 2 AS k, [a.item, x.item] AS items, count(*) AS support FROM t a
       JOIN t x ON x.file_name = a.file_name AND x.line_no = a.line_no AND x.item > a.item GROUP BY a.item, x.item),
l3 AS (SELECT 3 AS k, [a.item, x.item, y.item] AS items, count(*) AS support FROM t a
       JOIN t x ON x.file_name = a.file_name AND x.line_no = a.line_no AND x.item > a.item
       JOIN t y ON y.file_name = a.file_name AND y.line_no = a.line_no AND y.item > x.item GROUP BY a.item, x.item, y.item)
SELECT CAST(k AS INTEGER) AS k, items, support FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3)
WHERE support >= 100
