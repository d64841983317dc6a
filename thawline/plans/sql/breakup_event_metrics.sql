WITH $readings, $events, $peaks,
steps AS (
    SELECT *, (epoch_us(ts) - epoch_us(peak_ts)) / 3.6e9 AS since_peak,
        (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS step_seconds, lag(value) OVER w AS previous,
        min(if(ts <= peak_ts, value, NULL)) OVER (PARTITION BY site_no, event_date) AS start_flow
    FROM peak_windows
    WHERE series_type = 'inst_qw' AND value IS NOT NULL
    WINDOW w AS (PARTITION BY site_no, event_date ORDER BY ts)
)
SELECT site_no, event_date, peak_value, start_flow,
    -max(since_peak) FILTER (since_peak <= 0 AND value = start_flow) AS rise_hours,
    min(since_peak) FILTER (since_peak > 0 AND value <= peak_value / 2) AS half_fall_hours,
    max((value - previous) * 3600 / step_seconds) FILTER (step_seconds <= 7200) AS max_rise_per_hour,
    sum((value + previous) / 2 * step_seconds) FILTER (step_seconds <= 7200) AS volume_cubic_ft
FROM steps
GROUP BY ALL
