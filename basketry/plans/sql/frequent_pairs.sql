-- Item pairs in at least max(2, ceil(N/200)) prepared baskets.
WITH t AS (SELECT DISTINCT file_name, line_no, item FROM (SELECT file_name, line_no, unnest(items) AS item FROM (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0)) x WHERE item IS NOT NULL),
nb AS (SELECT count(*) AS n FROM (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0)),
th AS (SELECT greatest(2, (n + 199) // 200) AS s FROM nb),
l1 AS (SELECT 1 AS k, [a.item] AS items, count(*) AS support FROM t a GROUP BY a.item),
l2 AS (SELECT 2 AS k, [a.item, b.item] AS items, count(*) AS support FROM t a JOIN t b ON b.file_name = a.file_name AND b.line_no = a.line_no AND b.item > a.item GROUP BY a.item, b.item)
SELECT l.items, l.support
FROM (SELECT * FROM l2) l JOIN th ON TRUE
WHERE l.support >= th.s
