-- Every 3-subset of the distinct items of every prepared basket.
WITH b AS (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0),
t AS (SELECT DISTINCT file_name, line_no, unnest(items) AS item FROM b)
SELECT a.file_name, a.line_no, [a.item, x.item, y.item] AS items
FROM t a JOIN t x ON x.file_name = a.file_name AND x.line_no = a.line_no AND x.item > a.item
JOIN t y ON y.file_name = a.file_name AND y.line_no = a.line_no AND y.item > x.item
