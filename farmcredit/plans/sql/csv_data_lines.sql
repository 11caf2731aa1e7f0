-- The data lines of files whose headers don't collide, and whether each can be read.
SELECT file_name, line_no, fields, names,
    len(fields) = len(names) AND len(regexp_extract_all(line, '"')) % 2 = 0 AS is_readable
FROM csv_lines
JOIN (
    SELECT file_name, list(column_name ORDER BY column_no) AS names
    FROM normalize_csv_headers
    GROUP BY file_name
    HAVING NOT bool_or(collides)
) USING (file_name)
WHERE line_no > 1
