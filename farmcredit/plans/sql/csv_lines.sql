-- Every line of every upload that is not empty, numbered from 1, with its unquoted fields.
WITH lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (
        SELECT file_name, string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM crop_yield_files
    )
)
SELECT file_name, line, row_number() OVER (PARTITION BY file_name ORDER BY place) AS line_no,
    [
        if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*(?:"|$))*)', 1)
    ] AS fields
FROM lines
WHERE line != ''
