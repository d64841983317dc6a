WITH $csv_files,
chosen AS (SELECT *, detected_time AS time_at, detected_value AS value_at FROM headers),
$csv_lines
SELECT file_path, header[time_at] AS time_column, header[value_at] AS value_column,
    standard_time IS NOT NULL AND standard_value IS NOT NULL AS schema_ok,
    count(time_text) AS n_lines,
    if(time_at IS NULL, NULL, count(*) FILTER (time_text = '')) AS n_empty_times,
    if(time_at IS NULL, NULL, count(*) FILTER (time_text <> '' AND ts IS NULL)) AS n_bad_times,
    if(time_at IS NULL, NULL, count(ts) - count(DISTINCT ts)) AS n_repeated_times,
    if(value_at IS NULL, NULL, n_lines - count(value)) AS n_non_numeric
FROM chosen LEFT JOIN csv_lines USING (file_path)
GROUP BY file_path, header, time_at, value_at, standard_time, standard_value
