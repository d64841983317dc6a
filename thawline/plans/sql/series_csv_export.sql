WITH $readings
SELECT site_no, series_type, row_number() OVER w AS row_no, value_name, nullif(raw_value, '') AS raw_value,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 6e7 AS gap_minutes
FROM readings JOIN series_kinds USING (series_type)
WINDOW w AS (PARTITION BY site_no, series_type ORDER BY ts)
