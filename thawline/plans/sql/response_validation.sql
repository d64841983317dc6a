WITH $responses,
counts AS (
    SELECT response_id, count(*) AS n, n - count(ts) AS bad_times, n - count(
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(text) AS DOUBLE)) THEN TRY_CAST(trim(text) AS DOUBLE) END) AS non_numeric
    FROM all_records WHERE block_no = 1 GROUP BY response_id
),
judged AS (
    SELECT *, CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN series_type IS NULL THEN 'unknown_series'
            WHEN json_type(time_series) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
            WHEN n IS NULL THEN 'empty'
            WHEN bad_times > 0 THEN 'bad_time'
            ELSE 'ok' END AS status,
        status IN ('empty', 'bad_time', 'ok') AS is_read
    FROM responses LEFT JOIN counts USING (response_id)
)
SELECT response_id, site_no, status,
    if(is_read, coalesce(n, 0), NULL) AS n_records,
    if(is_read, coalesce(bad_times, 0), NULL) AS n_bad_times,
    if(is_read, coalesce(non_numeric, 0), NULL) AS n_non_numeric
FROM judged
