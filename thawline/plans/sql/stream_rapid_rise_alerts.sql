WITH $readings
SELECT site_no, ts, value AS stage, min(value) OVER w AS base_stage, round(value - base_stage, 6) AS rise
FROM readings
WHERE series_type = 'inst_hw' AND value <> -999999
WINDOW w AS (PARTITION BY site_no ORDER BY ts RANGE BETWEEN INTERVAL 3 HOUR PRECEDING
    AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY rise >= 2
