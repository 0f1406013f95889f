-- Prepared basket lines: id and items in line order, one row per non-blank line.
SELECT file_name, line_no, tok[1] AS basket_id, list_transform(tok[2:], lambda x: CAST(x AS BIGINT)) AS items FROM (SELECT file_name, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM basket_lines) WHERE len(tok) > 0
