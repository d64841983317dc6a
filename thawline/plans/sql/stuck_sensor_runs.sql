WITH $readings,
marked AS (
    SELECT *, coalesce(value = lag(value) OVER w AND ts <= lag(ts) OVER w + INTERVAL 120 MINUTE, false) AS continues
    FROM readings
    WHERE series_type <> 'daily_qw'
    WINDOW w AS (PARTITION BY site_no, series_type ORDER BY ts)
)
SELECT site_no, series_type, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings, min(value) AS value
FROM (SELECT *, count_if(NOT continues) OVER (PARTITION BY site_no, series_type ORDER BY ts) AS run_no FROM marked)
GROUP BY site_no, series_type, run_no
HAVING end_ts >= start_ts + INTERVAL 12 HOUR
