WITH $readings, $statistics
SELECT site_no, series_type, month(try_strptime(period, '%B'))::INT AS month_no, period AS month_name,
    n_values, min, max, mean, median, p5, p25, p75, p95
FROM stats
WHERE level = 'month_of_year'
