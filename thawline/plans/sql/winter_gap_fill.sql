WITH $readings, $declared_intervals, $grid,
good AS (
    SELECT site_no, series_type, ts AS before_ts, value AS before_value,
        lead(ts) OVER w AS after_ts, lead(value) OVER w AS after_value
    FROM readings
    WHERE value <> -999999
    WINDOW w AS (PARTITION BY site_no, series_type ORDER BY ts)
)
SELECT grid.site_no, grid.series_type, ts,
    before_value + (after_value - before_value) * (epoch_us(ts) - epoch_us(before_ts))
        / (epoch_us(after_ts) - epoch_us(before_ts)) AS value,
    before_ts, after_ts
FROM grid ASOF JOIN good ON grid.site_no = good.site_no AND grid.series_type = good.series_type AND ts >= before_ts
WHERE ts <> before_ts AND after_ts <= before_ts + if(grid.series_type = 'daily_qw', INTERVAL 72 HOUR, INTERVAL 2 HOUR)
