WITH $readings,
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY site_no, series_type ORDER BY ts) + INTERVAL 120 MINUTE AS after_outage
    FROM readings WHERE series_type <> 'daily_qw'
)
SELECT site_no, series_type, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_instants
FROM (SELECT *, count(*) FILTER (after_outage) OVER (PARTITION BY site_no, series_type ORDER BY ts) AS outages
    FROM marked)
GROUP BY site_no, series_type, outages
