-- Per run, every pair of distinct saved level-one items.
WITH s AS (SELECT DISTINCT run_id, items[1] AS item FROM (SELECT path, line_no, run_id, k, list_transform(tok[1:k], lambda x: CAST(x AS BIGINT)) AS items, CAST(tok[-1] AS BIGINT) AS support FROM (SELECT path, line_no, run_id, CAST(regexp_extract(path, '^[^/]+/K([0-9]+)/part-[^/]*$', 1) AS INTEGER) AS k, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM result_lines WHERE regexp_matches(path, '^[^/]+/K[0-9]+/part-[^/]*$'))) WHERE k = 1)
SELECT a.run_id, [a.item, b.item] AS items FROM s a JOIN s b ON b.run_id = a.run_id AND b.item > a.item
