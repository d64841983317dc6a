WITH $readings, $statistics,
thresholds AS (SELECT site_no, period, p95 AS threshold FROM stats WHERE series_type = 'daily_qw')
SELECT site_no, ts::DATE AS alert_date, threshold, count(*) AS n_above, min(ts) AS first_ts, max(value) AS peak_value
FROM (SELECT *, monthname(ts) AS period FROM readings WHERE series_type = 'inst_qw')
JOIN thresholds USING (site_no, period)
WHERE value > threshold
GROUP BY ALL
