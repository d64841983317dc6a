WITH $readings
SELECT site_no, ts, if(is_ice, 'ice_on', 'ice_off') AS transition, lag(ts) OVER w AS previous_ts,
    if(is_ice, lag(value) OVER w, value) AS open_flow
FROM readings
WHERE series_type = 'inst_qw' AND (is_ice OR value IS NOT NULL)
WINDOW w AS (PARTITION BY site_no ORDER BY ts)
QUALIFY is_ice <> lag(is_ice) OVER w
