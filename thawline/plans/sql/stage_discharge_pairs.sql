WITH $readings
SELECT h.site_no, h.ts, h.value AS stage, if(q.ts >= h.ts - INTERVAL 120 MINUTE, q.ts, NULL) AS discharge_ts,
    if(discharge_ts IS NULL, NULL, q.value) AS discharge, discharge_ts IS NOT NULL AND q.is_ice AS is_ice
FROM (SELECT * FROM readings WHERE series_type = 'inst_hw' AND value <> -999999) h
ASOF LEFT JOIN (SELECT * FROM readings WHERE series_type = 'inst_qw') q ON h.site_no = q.site_no AND h.ts >= q.ts
