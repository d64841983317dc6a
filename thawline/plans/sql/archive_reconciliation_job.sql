WITH $csv_files,
chosen AS (SELECT *, detected_time AS time_at, detected_value AS value_at FROM headers),
$csv_lines, $readings,
files AS (
    SELECT file_path, site_no, series_type,
        time_at IS NULL OR value_at IS NULL
            OR file_path IN (SELECT file_path FROM csv_lines WHERE NOT is_sound) AS is_rejected
    FROM chosen
),
archive AS (
    SELECT site_no, series_type, if(series_type = 'daily_qw', ts::DATE + INTERVAL 12 HOUR, ts) AS instant,
        last(value ORDER BY file_path, line_no) AS archived, true AS in_archive
    FROM csv_lines
    WHERE ts IS NOT NULL AND file_path IN (SELECT file_path FROM files WHERE NOT is_rejected)
    GROUP BY ALL
),
compared AS (
    FROM archive
    FULL JOIN (SELECT site_no, series_type, ts AS instant, value, true AS in_store FROM readings)
        USING (site_no, series_type, instant)
)
SELECT site_no, series_type, count(file_path) AS n_files, count(*) FILTER (is_rejected) AS n_rejected,
    count(*) FILTER (in_archive AND in_store AND archived IS NOT DISTINCT FROM value) AS n_equal,
    count(*) FILTER (in_archive AND in_store AND archived IS DISTINCT FROM value) AS n_different,
    count(*) FILTER (in_archive AND in_store IS NULL) AS n_archive_only,
    count(*) FILTER (in_store AND in_archive IS NULL) AS n_store_only,
    max(abs(archived - value)) AS max_difference
FROM (FROM compared UNION ALL BY NAME FROM files)
GROUP BY ALL
