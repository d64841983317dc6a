WITH $responses,
readings AS (SELECT site_no, series_type, ts, nullif(raw_value, '') AS raw_value, value FROM downloaded),
$events, $peaks
SELECT site_no, series_type, event_date, ts, raw_value, value, q_over_qp, dq FROM peak_windows
