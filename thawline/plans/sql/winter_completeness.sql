WITH $readings, $declared_intervals, $grid
SELECT site_no, series_type, winter_year, count(*) AS n_expected, count(value) AS n_present,
    n_readings - count(*) FILTER (observed) AS n_off_grid, 100 * n_present / n_expected AS completeness_pct,
    printf('%d-%d: Completeness = %.2f%%', winter_year, winter_year + 1,
        round_even(10000 * n_present / n_expected, 0) / 100) AS summary_line
FROM gridded
JOIN (SELECT site_no, series_type, winter_year, count(*) AS n_readings FROM readings WHERE in_winter GROUP BY ALL)
    USING (site_no, series_type, winter_year)
GROUP BY site_no, series_type, winter_year, n_readings
