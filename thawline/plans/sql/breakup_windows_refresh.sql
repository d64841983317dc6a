WITH $readings, $events, $peaks
SELECT site_no, series_type, event_date, ts, peak_ts, value, q_over_qp, dq FROM peak_windows
