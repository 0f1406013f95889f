-- Per run, the sets one item larger than its top saved level whose every subset one smaller is saved there.
WITH s AS (SELECT DISTINCT run_id, k, items FROM (SELECT path, line_no, run_id, k, list_transform(tok[1:k], lambda x: CAST(x AS BIGINT)) AS items, CAST(tok[-1] AS BIGINT) AS support FROM (SELECT path, line_no, run_id, CAST(regexp_extract(path, '^[^/]+/K([0-9]+)/part-[^/]*$', 1) AS INTEGER) AS k, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM result_lines WHERE regexp_matches(path, '^[^/]+/K[0-9]+/part-[^/]*$')))),
top AS (SELECT run_id, max(k) AS j FROM s GROUP BY run_id),
l AS (SELECT s.run_id, s.k, s.items FROM s JOIN top ON top.run_id = s.run_id AND s.k = top.j),
u AS (SELECT DISTINCT run_id, k, unnest(items) AS item FROM l),
c AS (SELECT l.run_id, l.k, list_sort(list_concat(l.items, [u.item])) AS items
      FROM l JOIN u ON u.run_id = l.run_id AND NOT list_contains(l.items, u.item)),
cd AS (SELECT DISTINCT run_id, k, items FROM c),
sub AS (SELECT cd.run_id, cd.k, cd.items, list_concat(cd.items[1:i - 1], cd.items[i + 1:]) AS sub
        FROM cd, range(1, k + 2) r(i)),
m AS (SELECT sub.run_id, sub.k, sub.items, l.items AS hit FROM sub LEFT JOIN l ON l.run_id = sub.run_id AND l.items = sub.sub)
SELECT run_id, CAST(k + 1 AS INTEGER) AS k, items FROM m
GROUP BY run_id, k, items
HAVING count(hit) = count(*)
