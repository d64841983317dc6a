WITH $readings, $declared_intervals, $grid
SELECT site_no, series_type, winter_year, count(*) AS n_expected, count(value) AS n_present,
    max(ts) FILTER (value IS NOT NULL) AS last_present_ts, 100 * n_present / n_expected AS completeness_pct
FROM gridded
GROUP BY site_no, series_type, winter_year
