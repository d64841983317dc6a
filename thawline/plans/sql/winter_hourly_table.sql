WITH $readings,
hours AS (
    SELECT site_no, date_trunc('hour', ts) AS hour_ts, ts::DATE AS day,
        avg(value) FILTER (series_type = 'inst_qw' AND value <> -999999) AS discharge,
        avg(value) FILTER (series_type = 'inst_hw' AND value <> -999999) AS stage_mean,
        max(value) FILTER (series_type = 'inst_hw' AND value <> -999999) AS stage_max,
        bool_or(series_type = 'inst_qw' AND is_ice) AS any_ice
    FROM readings WHERE in_winter AND series_type IN ('inst_qw', 'inst_hw') GROUP BY ALL
),
days AS (
    SELECT site_no, ts::DATE AS day, avg(value) AS daily_flow
    FROM readings WHERE series_type = 'daily_qw' AND value <> -999999 GROUP BY ALL
)
SELECT site_no, hour_ts, discharge, stage_mean, stage_max, daily_flow, any_ice
FROM hours LEFT JOIN days USING (site_no, day)
