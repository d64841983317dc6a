WITH $readings,
steps AS (
    SELECT site_no, series_type, lag(ts) OVER w AS start_ts, ts AS end_ts,
        (epoch_us(ts) - epoch_us(start_ts)) / 6e7 AS interval_minutes
    FROM readings
    WHERE series_type <> 'daily_qw'
    WINDOW w AS (PARTITION BY site_no, series_type ORDER BY ts)
    QUALIFY row_number() OVER w = 2 OR interval_minutes <= 120
)
SELECT *, lag(interval_minutes) OVER (PARTITION BY site_no, series_type ORDER BY end_ts) AS previous_minutes
FROM steps
QUALIFY interval_minutes <> previous_minutes
