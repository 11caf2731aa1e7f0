-- What became of each uploaded file.
SELECT file_name,
    CASE WHEN refused IS NULL THEN 'empty' WHEN refused THEN 'refused' ELSE 'loaded' END AS load_state,
    count(*) FILTER (is_readable) AS loaded_rows, count(*) FILTER (NOT is_readable) AS quarantined_rows
FROM crop_yield_files
LEFT JOIN (SELECT file_name, bool_or(collides) AS refused FROM normalize_csv_headers GROUP BY ALL) USING (file_name)
LEFT JOIN csv_data_lines USING (file_name)
GROUP BY ALL
