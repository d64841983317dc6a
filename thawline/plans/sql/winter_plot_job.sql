WITH $readings, $statistics,
noons AS (
    SELECT site_no, winter_year, max(series_type) AS stats_source, unnest(generate_series(
        make_timestamp(winter_year, 11, 1, 12, 0, 0),
            make_timestamp(winter_year + 1, 3, 30, 12, 0, 0), INTERVAL 1 DAY)) AS ts
    FROM readings
    WHERE in_winter AND series_type IN ('daily_qw', 'inst_qw')
    GROUP BY site_no, winter_year
)
SELECT noons.site_no, winter_year, winter_year || '-' || (winter_year + 1) AS winter, ts, stats_source, p5, mean, p95
FROM noons JOIN stats ON noons.site_no = stats.site_no AND stats_source = series_type AND period = strftime(ts, '%m-%d')
