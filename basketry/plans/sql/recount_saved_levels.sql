-- Each run's saved itemsets with the largest saved support and their support in the prepared baskets.
WITH b AS (SELECT file_name, line_no, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0),
sv AS (SELECT run_id, k, list_sort(list_distinct(items)) AS items, max(support) AS saved_support
       FROM (SELECT run_id, k, list_transform(tok[1:k], lambda x: CAST(x AS BIGINT)) AS items, CAST(tok[-1] AS BIGINT) AS support FROM (SELECT run_id, path, line_no, regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 1) AS kind, CAST(regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 2) AS INTEGER) AS k, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM result_lines WHERE regexp_matches(path, '^[^/]+/[KC][0-9]+/part-[^/]*$')) WHERE kind = 'K') GROUP BY run_id, k, list_sort(list_distinct(items))),
cnt AS (SELECT sv.run_id, sv.items, count(b.file_name) AS support
        FROM sv LEFT JOIN b ON list_has_all(b.items, sv.items) GROUP BY sv.run_id, sv.items)
SELECT sv.run_id, sv.k, sv.items, sv.saved_support, cnt.support, cnt.support = sv.saved_support AS matches
FROM sv JOIN cnt ON cnt.run_id = sv.run_id AND cnt.items = sv.items
