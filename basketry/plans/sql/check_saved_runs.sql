-- Line counts and level-rule checks per run and saved folder.
WITH lv AS (SELECT run_id, path, line_no, regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 1) AS kind, CAST(regexp_extract(path, '^[^/]+/([KC])([0-9]+)/part-[^/]*$', 2) AS INTEGER) AS k, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM result_lines WHERE regexp_matches(path, '^[^/]+/[KC][0-9]+/part-[^/]*$')),
p AS (SELECT run_id, kind, k,
             CASE WHEN len(tok) = CASE WHEN kind = 'K' THEN k + 1 ELSE k END
                   AND len(list_filter(tok, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0
                  THEN list_transform(tok[1:k], lambda x: CAST(x AS BIGINT)) END AS items
      FROM lv),
q AS (SELECT *, items IS NOT NULL AND items = list_sort(list_distinct(items)) AS good FROM p),
counts AS (SELECT run_id, kind, k, count(*) AS n_lines, count(DISTINCT list_sort(items)) AS n_distinct,
                  count(*) FILTER (WHERE NOT good) AS bad_lines
           FROM q GROUP BY run_id, kind, k),
sets AS (SELECT DISTINCT run_id, kind, k, list_sort(items) AS items FROM q WHERE items IS NOT NULL),
sub AS (SELECT s.run_id, s.kind, s.k, s.items, list_concat(s.items[1:i - 1], s.items[i + 1:]) AS sub
        FROM sets s, range(1, len(s.items) + 1) r(i) WHERE s.k > 1),
kset AS (SELECT run_id, k, items FROM sets WHERE kind = 'K'),
open AS (SELECT DISTINCT sub.run_id, sub.kind, sub.k, sub.items FROM sub
         LEFT JOIN kset ON kset.run_id = sub.run_id AND kset.k = sub.k - 1 AND kset.items = sub.sub WHERE kset.items IS NULL),
nc AS (SELECT run_id, kind, k, count(*) AS not_closed FROM open GROUP BY run_id, kind, k),
cset AS (SELECT run_id, k, items FROM sets WHERE kind = 'C'),
outside AS (SELECT s.run_id, s.k FROM sets s LEFT JOIN cset ON cset.run_id = s.run_id AND cset.k = s.k AND cset.items = s.items
            WHERE s.kind = 'K' AND s.k >= 3 AND cset.items IS NULL),
ncand AS (SELECT run_id, k, count(*) AS not_candidate FROM outside GROUP BY run_id, k)
SELECT c.run_id, c.kind, CAST(c.k AS INTEGER) AS k, c.n_lines, c.n_distinct, c.bad_lines,
       coalesce(nc.not_closed, 0) AS not_closed,
       CASE WHEN c.kind = 'K' AND c.k >= 3 THEN coalesce(ncand.not_candidate, 0) END AS not_candidate
FROM counts c
LEFT JOIN nc ON nc.run_id = c.run_id AND nc.kind = c.kind AND nc.k = c.k
LEFT JOIN ncand ON ncand.run_id = c.run_id AND ncand.k = c.k
