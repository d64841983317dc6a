WITH $readings,
landed AS (
    SELECT site_no, series_type, count(*) AS n_rows, count(DISTINCT reading_id) AS n_distinct,
        count(DISTINCT reading_id) FILTER (ts IS NULL) AS n_untimed
    FROM gage_readings GROUP BY ALL
)
SELECT site_no, series_type, n_rows, n_rows - n_distinct AS n_redelivered, n_untimed,
    n_distinct - n_untimed - count(ts) AS n_superseded,
    count(*) FILTER (is_ice) AS n_ice,
    count(*) FILTER (value = -999999) AS n_sentinel,
    count(*) FILTER (value <> -999999) AS n_numeric,
    count(*) FILTER (value IS NULL AND NOT is_ice) AS n_unreadable,
    count(*) FILTER (loaded_at > ts + INTERVAL 30 DAY) AS n_late
FROM landed LEFT JOIN readings USING (site_no, series_type)
GROUP BY site_no, series_type, n_rows, n_distinct, n_untimed
