WITH $readings,
winter AS (SELECT * FROM readings WHERE in_winter AND series_type = 'inst_qw'),
breaks AS (
    SELECT * FROM winter
    QUALIFY value IS NULL OR ts > lag(ts) OVER (PARTITION BY site_no, winter_year ORDER BY ts) + INTERVAL 24 HOUR
)
SELECT site_no, winter_year, ts, false AS inserted, value FROM winter
UNION ALL
SELECT site_no, winter_year, ts - INTERVAL 1 SECOND, true, NULL FROM breaks
