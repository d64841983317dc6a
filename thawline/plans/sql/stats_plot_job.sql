WITH $readings, $statistics,
elements AS (
    SELECT site_no, series_type, level, if(level = 'month_of_year', period[:3], period) AS period,
        unnest(['Min', 'Max', 'Mean', 'Median', 'Min-P5', 'P5-P25', 'P25-Median', 'Median-P75', 'P75-P95', 'P95-Max'])
            AS element,
        unnest([min, max, mean, median, min, p5, p25, median, p75, p95]) AS lower,
        unnest([min, max, mean, median, p5, p25, median, p75, p95, max]) AS upper
    FROM stats
    WHERE series_type IN ('daily_qw', 'inst_qw') AND level <> 'year_month'
)
SELECT *, log10(if(lower > 0, lower, NULL)) AS log_lower, log10(if(upper > 0, upper, NULL)) AS log_upper FROM elements
