WITH $readings, $flows,
peers AS (
    SELECT *, count(*) OVER w AS n_years, quantile_cont(flow, [0.05, 0.25, 0.5, 0.75, 0.95]) OVER w AS p
    FROM flows
    WINDOW w AS (PARTITION BY site_no, strftime(flow_date, '%m-%d'))
)
SELECT site_no, flow_date, flow, n_years,
    CASE WHEN round(flow, 6) <= round(p[1], 6) THEN 'Min-P5'
        WHEN round(flow, 6) <= round(p[2], 6) THEN 'P5-P25'
        WHEN round(flow, 6) <= round(p[3], 6) THEN 'P25-Median'
        WHEN round(flow, 6) <= round(p[4], 6) THEN 'Median-P75'
        WHEN round(flow, 6) <= round(p[5], 6) THEN 'P75-P95'
        ELSE 'P95-Max' END AS band,
    100 * flow / nullif(p[3], 0) AS pct_of_median
FROM peers
