WITH $csv_files,
chosen AS (SELECT *, standard_time AS time_at, standard_value AS value_at FROM headers),
$csv_lines,
readings AS (
    SELECT *, if(month(ts) BETWEEN 4 AND 10, NULL, ts) AS winter_ts
    FROM csv_lines
    WINDOW same_file AS (PARTITION BY file_path)
    QUALIFY bool_and(is_sound) OVER same_file
        AND count(winter_ts) OVER same_file = count(DISTINCT winter_ts) OVER same_file
),
$declared_intervals, $grid
SELECT site_no, series_type, winter_year, ts, value FROM gridded
