WITH $responses
SELECT response_id, site_no, series_type,
    strftime(min(ts), '%Y-%m-%d %H:%M') AS start_text, strftime(max(ts), '%Y-%m-%d %H:%M') AS end_text,
    count(*) AS total_records, count(*) FILTER (param_cd = '00060' AND raw_value = 'Ice') AS ice_records
FROM records
GROUP BY ALL
