-- Saved itemset lines with support of at least 100.
SELECT * FROM (SELECT path, line_no, run_id, k, list_transform(tok[1:k], lambda x: CAST(x AS BIGINT)) AS items, CAST(tok[-1] AS BIGINT) AS support FROM (SELECT path, line_no, run_id, CAST(regexp_extract(path, '^[^/]+/K([0-9]+)/part-[^/]*$', 1) AS INTEGER) AS k, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM result_lines WHERE regexp_matches(path, '^[^/]+/K[0-9]+/part-[^/]*$'))) WHERE support >= 100
