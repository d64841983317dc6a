WITH $readings
SELECT site_no, series_type, ts, value, value_name, unit_cd
FROM readings JOIN series_catalog USING (site_no, series_type) LEFT JOIN series_kinds USING (series_type)
WHERE coalesce(ts::DATE >= avail_start, true) AND coalesce(ts::DATE <= avail_end, true)
