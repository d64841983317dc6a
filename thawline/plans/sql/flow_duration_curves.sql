WITH $readings, $flows
SELECT site_no, season, unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) AS exceedance_pct,
    unnest(quantile_cont(flow, [0.99, 0.95, 0.9, 0.75, 0.5, 0.25, 0.1, 0.05, 0.01])) AS flow, count(*) AS n_days
FROM (SELECT *, unnest([if(in_winter, 'winter', 'open'), 'all']) AS season FROM flows)
GROUP BY site_no, season
