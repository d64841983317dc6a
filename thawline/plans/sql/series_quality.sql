WITH $readings,
steps AS (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY site_no, series_type ORDER BY ts))) / 6e7 AS gap
    FROM readings
)
SELECT site_no, series_type, count(*) AS n_records, count(*) FILTER (is_ice AND series_type <> 'inst_hw') AS n_ice,
    min(ts) AS start_ts, max(ts) AS end_ts,
    if(series_type = 'daily_qw', 1440, median(gap) FILTER (gap <= 120)) AS sampling_interval_minutes,
    1 + if(series_type = 'daily_qw', (epoch_us(end_ts) - epoch_us(start_ts)) // 86400000000,
        (epoch_us(end_ts) - epoch_us(start_ts)) / 6e7 / sampling_interval_minutes) AS expected_periods,
    100 * n_records / expected_periods AS completeness_pct
FROM steps
GROUP BY site_no, series_type
