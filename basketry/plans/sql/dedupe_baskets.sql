-- Prepared baskets as their distinct items, ascending.
WITH b AS (SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0)
SELECT file_name, line_no, basket_id, list_sort(list_distinct(items)) AS items FROM b
