WITH $readings, $flows
SELECT basin_cd, strftime(flow_date, '%Y-%m') AS year_month, count(DISTINCT site_no) AS n_sites,
    count(*) AS n_site_days,
    avg(flow / drainage_sq_mi) AS mean_yield, max(flow / drainage_sq_mi) AS max_yield
FROM flows JOIN gage_sites USING (site_no)
WHERE basin_cd IS NOT NULL AND isfinite(drainage_sq_mi) AND drainage_sq_mi > 0
GROUP BY ALL
