WITH $readings,
iced AS (
    SELECT *, lag(value IGNORE NULLS) OVER w AS earlier, lead(value IGNORE NULLS) OVER w AS later,
        coalesce(lag(is_ice) OVER w AND ts <= lag(ts) OVER w + INTERVAL 24 HOUR, false) AS continues
    FROM readings
    WHERE series_type IN ('daily_qw', 'inst_qw')
    WINDOW w AS (PARTITION BY site_no, series_type ORDER BY ts)
    QUALIFY is_ice
)
SELECT site_no, series_type, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
    first(earlier ORDER BY ts) AS flow_before, last(later ORDER BY ts) AS flow_after
FROM (SELECT *, count_if(NOT continues) OVER (PARTITION BY site_no, series_type ORDER BY ts) AS spell FROM iced)
GROUP BY site_no, series_type, spell
