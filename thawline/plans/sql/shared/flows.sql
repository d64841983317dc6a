flows AS (
    SELECT site_no, ts::DATE AS flow_date, winter_year, in_winter, avg(value) AS flow
    FROM readings
    WHERE series_type = 'daily_qw' AND value IS NOT NULL
    GROUP BY ALL
)
