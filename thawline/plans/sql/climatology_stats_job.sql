WITH $csv_files,
chosen AS (SELECT *, detected_time AS time_at, detected_value AS value_at FROM headers),
$csv_lines,
readings AS (SELECT * FROM csv_lines QUALIFY bool_and(is_sound) OVER (PARTITION BY file_path) AND ts IS NOT NULL),
$statistics
SELECT * EXCLUDE (n_values) FROM stats
