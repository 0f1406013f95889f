-- Items in at least max(2, ceil(N/200)) prepared baskets, counted once per basket.
WITH b AS (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0),
t AS (SELECT DISTINCT file_name, line_no, unnest(items) AS item FROM b)
SELECT item, count(*) AS support FROM t GROUP BY item
HAVING count(*) >= (SELECT greatest(2, (count(*) + 199) // 200) FROM b)
