WITH $readings
SELECT site_no, series_type, row_number() OVER (PARTITION BY site_no, series_type ORDER BY ts)::INT AS row_no,
    ts, raw_value, value, count(*) OVER (PARTITION BY site_no, series_type) AS n_readings
FROM readings
QUALIFY row_no <= 5
