WITH $responses,
readings AS (SELECT site_no, series_type, ts, value FROM downloaded),
intervals AS (
    SELECT site_no, series_type, count(*) AS n_readings, if(series_type = 'daily_qw', 1440,
        coalesce(nullif(round_even(median(gap) FILTER (gap <= 120), 2), 0), 15)) AS interval_minutes
    FROM (
        SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY site_no, series_type ORDER BY ts))) / 6e7 AS gap
        FROM readings
    )
    GROUP BY site_no, series_type
),
$statistics, $grid, $events, $peaks
SELECT site_no, series_type, n_readings, interval_minutes, n_stat_rows,
    coalesce(g.n, 0) AS n_grid_rows, coalesce(g.n_values, 0) AS n_grid_values,
    coalesce(w.n_dates, 0) AS n_events, coalesce(w.n, 0) AS n_event_rows
FROM intervals
JOIN (SELECT site_no, series_type, count(*) AS n_stat_rows FROM stats GROUP BY ALL) USING (site_no, series_type)
LEFT JOIN (SELECT site_no, series_type, count(*) AS n, count(value) AS n_values FROM gridded GROUP BY ALL) g
    USING (site_no, series_type)
LEFT JOIN (SELECT site_no, series_type, count(*) AS n, count(DISTINCT event_date) AS n_dates
    FROM peak_windows GROUP BY ALL) w
    USING (site_no, series_type)
