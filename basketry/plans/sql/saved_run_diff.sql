-- Sets that differ between a run and the run it repeats, on the levels that both have saved.
WITH f AS (SELECT DISTINCT run_id, CAST(regexp_extract(path, '/K([0-9]+)/', 1) AS INTEGER) AS k FROM mining_lines WHERE path LIKE '%/K%/%'),
s AS (SELECT run_id, CAST(regexp_extract(path, '/K([0-9]+)/', 1) AS INTEGER) AS k, list_sort(CAST(string_split(line, ',')[:-2] AS BIGINT[])) AS items, max(CAST(string_split(line, ',')[-1] AS BIGINT)) AS support
      FROM mining_lines WHERE path LIKE '%/K%/part-%' GROUP BY ALL),
c AS (SELECT r.run_id, r.previous_run_id, f.k FROM mining_runs r JOIN f ON f.run_id = r.run_id JOIN f g ON g.run_id = r.previous_run_id AND g.k = f.k),
a AS (SELECT c.*, s.items, s.support FROM c JOIN s ON s.run_id = c.run_id AND s.k = c.k),
b AS (SELECT c.*, s.items, s.support FROM c JOIN s ON s.run_id = c.previous_run_id AND s.k = c.k)
SELECT run_id, previous_run_id, k, items, CASE WHEN b.support IS NULL THEN 'gained' WHEN a.support IS NULL THEN 'lost' ELSE 'changed' END AS change,
       b.support AS support_before, a.support AS support_after
FROM a FULL JOIN b USING (run_id, previous_run_id, k, items) WHERE a.support IS DISTINCT FROM b.support
