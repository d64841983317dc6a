WITH days AS (
    SELECT *, listed AND coalesce(day >= avail_start, true) AND coalesce(day <= avail_end, true) AS is_inside
    FROM (SELECT DISTINCT site_no, series_type, ts::DATE AS day FROM gage_readings WHERE ts IS NOT NULL)
    FULL JOIN (SELECT *, true AS listed FROM series_catalog) USING (site_no, series_type)
)
SELECT site_no, series_type,
    CASE WHEN listed IS NULL THEN 'unlisted' WHEN count(day) = 0 THEN 'missing' ELSE 'present' END AS status,
    min(day) AS first_date, max(day) AS last_date,
    count(day) FILTER (is_inside) AS days_inside, count(day) - days_inside AS days_outside,
    if(avail_start <= avail_end, 100 * days_inside / (avail_end - avail_start + 1), NULL) AS coverage_pct
FROM days
GROUP BY site_no, series_type, listed, avail_start, avail_end
