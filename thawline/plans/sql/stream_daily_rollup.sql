WITH $readings
SELECT site_no, series_type, ts::DATE AS reading_date, count(*) AS n_readings, count(*) FILTER (is_ice) AS n_ice,
    count(good) AS n_values, min(good) AS min_value, avg(good) AS mean_value, max(good) AS max_value,
    first(ts ORDER BY good DESC, ts) FILTER (good IS NOT NULL) AS peak_ts
FROM (SELECT *, nullif(value, -999999) AS good FROM readings WHERE series_type <> 'daily_qw')
GROUP BY ALL
