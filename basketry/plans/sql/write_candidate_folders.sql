-- Candidate triples: every 3-set of items whose three 2-subsets are in at least 100 prepared baskets.
WITH b AS (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0),
t AS (SELECT DISTINCT file_name, line_no, unnest(items) AS item FROM b),
p AS (SELECT a.item AS i, x.item AS j FROM t a JOIN t x ON x.file_name = a.file_name AND x.line_no = a.line_no AND x.item > a.item
      GROUP BY a.item, x.item HAVING count(*) >= 100)
SELECT CAST(3 AS INTEGER) AS k, concat_ws(',', p1.i, p1.j, p2.j) AS line
FROM p p1 JOIN p p2 ON p2.i = p1.i AND p2.j > p1.j JOIN p p3 ON p3.i = p1.j AND p3.j = p2.j
