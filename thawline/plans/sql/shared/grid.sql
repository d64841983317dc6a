grid AS (
    SELECT site_no, series_type, winter_year, unnest(
        CASE WHEN series_type = 'daily_qw'
            THEN generate_series(make_timestamp(winter_year, 11, 1, 12, 0, 0),
                make_timestamp(winter_year + 1, 3, 31, 12, 0, 0), INTERVAL 1 DAY)
            ELSE generate_series(make_timestamp(winter_year, 11, 1, 0, 0, 0),
                make_timestamp(winter_year + 1, 3, 31, 0, 0, 0),
                to_microseconds((coalesce(interval_minutes, 15) * 6e7)::BIGINT))
        END) AS ts
    FROM (SELECT DISTINCT site_no, series_type, if(month(ts) >= 11, year(ts), year(ts) - 1)::INT AS winter_year
        FROM readings WHERE month(ts) NOT BETWEEN 4 AND 10)
    LEFT JOIN intervals USING (site_no, series_type)
),
gridded AS (
    SELECT grid.*, readings.value, readings.ts IS NOT NULL AS observed
    FROM grid LEFT JOIN readings USING (site_no, series_type, ts)
)
