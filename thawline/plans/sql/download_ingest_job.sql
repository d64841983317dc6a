WITH $responses
SELECT response_id, record_no, site_no, series_type, ts, raw_value, value, raw_value IS NOT DISTINCT
FROM 'Ice' AS is_ice
FROM records
