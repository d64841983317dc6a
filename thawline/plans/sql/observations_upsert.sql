WITH $readings, $responses
SELECT site_no, series_type, ts,
    if(response_id IS NULL, readings.raw_value, downloaded.raw_value) AS raw_value,
    if(response_id IS NULL, readings.value, downloaded.value) AS value,
    CASE WHEN response_id IS NULL THEN 'kept'
        WHEN reading_id IS NULL THEN 'inserted'
        WHEN readings.raw_value IS NOT DISTINCT FROM downloaded.raw_value THEN 'unchanged'
        ELSE 'updated' END AS action
FROM readings FULL JOIN downloaded USING (site_no, series_type, ts)
