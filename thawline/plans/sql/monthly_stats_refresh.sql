WITH $readings, $statistics,
arrivals AS (
    SELECT site_no, series_type, strftime(ts, '%Y-%m') AS period, max(loaded_at) >= TIMESTAMP '2023-01-01' AS refreshed
    FROM gage_readings GROUP BY ALL
)
SELECT site_no, series_type, period AS year_month, n_values, min, max, mean, median, p5, p25, p75, p95, refreshed
FROM stats JOIN arrivals USING (site_no, series_type, period)
