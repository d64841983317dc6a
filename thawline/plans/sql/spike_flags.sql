WITH $readings
SELECT site_no, series_type, ts, value, median(value) OVER five AS local_median, value - local_median AS deviation
FROM readings
WHERE series_type <> 'daily_qw' AND value IS NOT NULL
WINDOW five AS (PARTITION BY site_no, series_type ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER five = 5 AND min(ts) OVER five >= ts - INTERVAL 4 HOUR
    AND max(ts) OVER five <= ts + INTERVAL 4 HOUR
    AND round(abs(deviation), 6) > greatest(1, abs(local_median))
