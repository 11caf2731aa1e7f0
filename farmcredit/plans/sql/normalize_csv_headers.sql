-- Each header field's column name, and whether it collides with another of the same file.
WITH headers AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS raw_header
    FROM csv_lines
    WHERE line_no = 1
)
SELECT *, lower(trim(regexp_replace(raw_header, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS column_name,
    count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM headers
