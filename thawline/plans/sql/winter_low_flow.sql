WITH $readings, $flows,
weeks AS (
    SELECT site_no, winter_year, flow_date, round(avg(flow) OVER w, 6) AS mean
    FROM flows
    WHERE in_winter
    WINDOW w AS (PARTITION BY site_no ORDER BY flow_date RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAY FOLLOWING)
    QUALIFY count(*) OVER w = 7
)
SELECT site_no, winter_year, count(*) AS n_weeks, first(flow_date ORDER BY mean, flow_date) AS week_start,
    min(mean) AS low_flow
FROM weeks
GROUP BY ALL
