WITH $readings
SELECT site_no, series_type, ts, reading_id, raw_value, value, is_ice, winter_year, n_versions
FROM readings
JOIN (SELECT site_no, series_type, ts, count(DISTINCT reading_id) AS n_versions FROM gage_readings GROUP BY ALL)
    USING (site_no, series_type, ts)
