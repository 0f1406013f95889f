-- The article field of every export data line, raw and as an integer (null unless all digits).
WITH c AS (SELECT file_name, line_no, line, tok, CASE WHEN len(tok) = 0 THEN 'blank' WHEN len(tok) >= 3 AND tok[3] = 'article_id' THEN 'header' WHEN len(tok) < 3 THEN 'short' WHEN NOT regexp_full_match(tok[3], '[0-9]+') THEN 'not_integer' ELSE 'valid' END AS status FROM (SELECT file_name, line_no, line, list_filter(string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ','), lambda x: x <> '') AS tok FROM log_lines))
SELECT file_name, line_no, tok[3] AS raw, CASE WHEN regexp_full_match(tok[3], '[0-9]+') THEN CAST(tok[3] AS BIGINT) END AS item
FROM c WHERE status NOT IN ('blank', 'header', 'short')
