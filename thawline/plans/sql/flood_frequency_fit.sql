WITH $readings, $flows,
moments AS (
    SELECT site_no, count(*) AS n_years, avg(peak) AS m, stddev_samp(peak) AS s, unnest([2, 5, 10, 25, 50, 100]) AS t
    FROM (SELECT site_no, max(flow) AS peak FROM flows GROUP BY site_no, winter_year HAVING count(*) >= 200)
    GROUP BY site_no
    HAVING n_years >= 2
)
SELECT site_no, t AS return_years, n_years, m - s * sqrt(6) / pi() * (0.5772 + ln(ln(t / (t - 1)))) AS flood_flow
FROM moments
