WITH $readings
SELECT site_no, series_type, max(ts) AS last_ts, last(raw_value ORDER BY ts) AS raw_value,
    last(is_ice ORDER BY ts) AS is_ice, max(ts) FILTER (value <> -999999) AS good_ts,
    last(value ORDER BY ts) FILTER (value <> -999999) AS good_value
FROM readings
GROUP BY ALL
