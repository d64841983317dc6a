WITH $readings, $events, $peaks,
wanted AS (SELECT *, unnest(['daily_qw', 'inst_qw', 'inst_hw']) AS series_type FROM breakups),
found AS (
    SELECT site_no, series_type, event_date, peak_ts, peak_value, min(value) AS window_min
    FROM peak_windows GROUP BY ALL
)
SELECT site_no, event_date, series_type,
    CASE WHEN NOT EXISTS (FROM readings r WHERE r.site_no = w.site_no AND r.series_type = w.series_type)
        THEN 'no_series'
        WHEN NOT EXISTS (FROM readings r WHERE r.site_no = w.site_no AND r.series_type = w.series_type
            AND r.ts::DATE = w.event_date) THEN 'no_data_on_date'
        WHEN peak_ts IS NULL THEN 'no_value'
        ELSE 'ok' END AS status,
    peak_ts, peak_value, window_min
FROM wanted w LEFT JOIN found USING (site_no, series_type, event_date)
