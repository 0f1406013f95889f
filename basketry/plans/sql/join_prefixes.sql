-- Per run and level, itemsets sharing all but their last item, joined into one item larger.
WITH s AS (SELECT DISTINCT run_id, k, items FROM (SELECT path, line_no, run_id, k, list_transform(tok[1:k], lambda x: CAST(x AS BIGINT)) AS items, CAST(tok[-1] AS BIGINT) AS support FROM (SELECT path, line_no, run_id, CAST(regexp_extract(path, '^[^/]+/K([0-9]+)/part-[^/]*$', 1) AS INTEGER) AS k, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM result_lines WHERE regexp_matches(path, '^[^/]+/K[0-9]+/part-[^/]*$'))))
SELECT a.run_id, CAST(a.k + 1 AS INTEGER) AS k, list_concat(a.items, [b.items[len(b.items)]]) AS items
FROM s a JOIN s b ON b.run_id = a.run_id AND b.k = a.k AND b.items[1:len(b.items) - 1] = a.items[1:len(a.items) - 1]
 AND a.items[len(a.items)] < b.items[len(b.items)]
