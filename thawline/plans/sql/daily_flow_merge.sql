WITH $readings
SELECT site_no, ts::DATE AS flow_date,
    avg(value) FILTER (series_type = 'daily_qw') AS daily_flow,
    avg(value) FILTER (series_type = 'inst_qw') AS inst_mean,
    count(*) FILTER (series_type = 'inst_qw') AS n_inst,
    inst_mean / nullif(daily_flow, 0) AS ratio,
    coalesce(daily_flow, inst_mean) AS best_flow,
    if(daily_flow IS NULL, 'inst_qw', 'daily_qw') AS source
FROM readings
WHERE series_type IN ('daily_qw', 'inst_qw') AND value IS NOT NULL
GROUP BY site_no, flow_date
