WITH $readings, $statistics,
compared AS (
    SELECT site_no, series_type, winter_year, ts::DATE AS day, value > p95 AS is_above, value < p5 AS is_below
    FROM (SELECT *, strftime(ts, '%m-%d') AS period FROM readings) JOIN stats USING (site_no, series_type, period)
    WHERE in_winter AND value IS NOT NULL AND series_type IN ('daily_qw', 'inst_qw')
),
high_days AS (
    SELECT *, day - row_number() OVER (PARTITION BY site_no, series_type ORDER BY day)::INT AS run
    FROM (SELECT DISTINCT site_no, series_type, winter_year, day FROM compared WHERE is_above)
),
longest AS (
    SELECT site_no, series_type, winter_year, max(n_days) AS n_days
    FROM (SELECT site_no, series_type, winter_year, run, count(*) AS n_days FROM high_days GROUP BY ALL)
    GROUP BY ALL
)
SELECT site_no, series_type, winter_year, count(*) AS n_values, count(*) FILTER (is_above) AS n_above,
    count(*) FILTER (is_below) AS n_below, coalesce(n_days, 0)::INT AS longest_high_days
FROM compared LEFT JOIN longest USING (site_no, series_type, winter_year)
GROUP BY ALL
