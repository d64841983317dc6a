unrounded AS (
    SELECT site_no, series_type, level, period, count(value) AS n_values,
        min(value) AS min, max(value) AS max, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.25) AS p25,
        quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95
    FROM (
        SELECT *, unnest(['day_of_year', 'year_month', 'month_of_year']) AS level,
            unnest([strftime(ts, '%m-%d'), strftime(ts, '%Y-%m'), monthname(ts)]) AS period
        FROM readings
    )
    GROUP BY ALL
),
stats AS (
    SELECT site_no, series_type, level, period, n_values,
        round_even(if(abs(min - floor(min) - 0.5) <= 1e-6, floor(min) + 0.5, min), 0) AS min,
        round_even(if(abs(max - floor(max) - 0.5) <= 1e-6, floor(max) + 0.5, max), 0) AS max,
        round_even(if(abs(mean - floor(mean) - 0.5) <= 1e-6, floor(mean) + 0.5, mean), 0) AS mean,
        round_even(if(abs(median - floor(median) - 0.5) <= 1e-6, floor(median) + 0.5, median), 0) AS median,
        round_even(if(abs(p5 - floor(p5) - 0.5) <= 1e-6, floor(p5) + 0.5, p5), 0) AS p5,
        round_even(if(abs(p25 - floor(p25) - 0.5) <= 1e-6, floor(p25) + 0.5, p25), 0) AS p25,
        round_even(if(abs(p75 - floor(p75) - 0.5) <= 1e-6, floor(p75) + 0.5, p75), 0) AS p75,
        round_even(if(abs(p95 - floor(p95) - 0.5) <= 1e-6, floor(p95) + 0.5, p95), 0) AS p95
    FROM unrounded
)
