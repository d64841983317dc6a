WITH $readings, $statistics
SELECT site_no, series_type, period AS day_of_year, n_values, min, max, mean, median, p5, p25, p75, p95
FROM stats
WHERE level = 'day_of_year'
