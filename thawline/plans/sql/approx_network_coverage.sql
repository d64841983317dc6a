SELECT series_type, period, count(DISTINCT site_no) AS n_sites, count(DISTINCT (site_no, ts::DATE)) AS n_site_days,
    count(DISTINCT site_no) FILTER (raw_value = 'Ice') AS n_ice_sites, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), 'all']) AS period FROM gage_readings WHERE ts IS NOT NULL)
GROUP BY ALL
