SELECT site_no, series_type, param_cd, service,
    greatest(last_date, coalesce(avail_start, CASE series_type
        WHEN 'daily_qw' THEN DATE '1932-10-01' WHEN 'inst_qw' THEN DATE '1986-10-01'
            ELSE DATE '2007-10-01' END)) AS start_date,
    coalesce(avail_end, DATE '2025-02-28') AS end_date,
    last_date IS NULL AS first_download
FROM series_catalog
JOIN series_kinds USING (series_type)
LEFT JOIN (SELECT site_no, series_type, max(ts)::DATE AS last_date FROM gage_readings GROUP BY ALL)
    USING (site_no, series_type)
WHERE start_date <= end_date
