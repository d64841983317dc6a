WITH $responses
SELECT site_no, series_type, ts, response_id, raw_value, value FROM downloaded
