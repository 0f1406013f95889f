-- Pairs of each prepared basket whose two items are both frequent at level one.
WITH b AS (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0),
t AS (SELECT DISTINCT file_name, line_no, unnest(items) AS item FROM b),
f AS (SELECT item FROM t GROUP BY item HAVING count(*) >= (SELECT greatest(2, (count(*) + 199) // 200) FROM b)),
tf AS (SELECT * FROM t WHERE item IN (SELECT item FROM f))
SELECT a.file_name, a.line_no, [a.item, x.item] AS items
FROM tf a JOIN tf x ON x.file_name = a.file_name AND x.line_no = a.line_no AND x.item > a.item
