WITH $readings, $events, $peaks
SELECT up.site_no, up.event_date, up.series_type, downstream_site_no, down.event_date AS downstream_event_date,
    (epoch_us(down.peak_ts) - epoch_us(up.peak_ts)) / 3.6e9 AS lag_hours
FROM peaks up
JOIN gage_sites USING (site_no)
JOIN peaks down ON down.site_no = downstream_site_no AND down.series_type = up.series_type
WHERE downstream_site_no <> up.site_no AND abs(lag_hours) <= 120
QUALIFY row_number() OVER (
    PARTITION BY up.site_no, up.event_date, up.series_type ORDER BY abs(lag_hours), down.peak_ts, down.event_date) = 1
