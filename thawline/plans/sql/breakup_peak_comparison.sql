WITH $readings, $events, $peaks
SELECT site_no, event_date, d.peak_value AS daily_peak, q.peak_value AS inst_peak, h.peak_value AS stage_peak,
    q.peak_value / nullif(d.peak_value, 0) AS peak_ratio,
    (epoch_us(q.peak_ts) - epoch_us(h.peak_ts)) / 6e7 AS stage_lead_minutes
FROM (FROM peaks WHERE series_type = 'daily_qw') d
FULL JOIN (FROM peaks WHERE series_type = 'inst_qw') q USING (site_no, event_date)
FULL JOIN (FROM peaks WHERE series_type = 'inst_hw') h USING (site_no, event_date)
