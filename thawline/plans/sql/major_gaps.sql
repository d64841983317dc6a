WITH $readings
SELECT site_no, series_type, lag(ts) OVER w AS gap_start, ts AS gap_end,
    (epoch_us(ts) - epoch_us(gap_start)) / 6e7 AS gap_minutes,
    strftime(gap_start, '%Y-%m-%d %H:%M:%S') || ' to ' || strftime(ts, '%Y-%m-%d %H:%M:%S') AS gap_text
FROM readings
WHERE series_type <> 'daily_qw'
WINDOW w AS (PARTITION BY site_no, series_type ORDER BY ts)
QUALIFY row_number() OVER w >= 3 AND gap_minutes > 120
