WITH $readings,
bucketed AS (
    SELECT site_no, series_type, ts,
        least(499, 500 * (epoch_us(ts) - epoch_us(min(ts) OVER w))::HUGEINT
            // greatest(1, epoch_us(max(ts) OVER w) - epoch_us(min(ts) OVER w)))::INT AS bucket,
        value
    FROM readings
    WHERE value <> -999999
    WINDOW w AS (PARTITION BY site_no, series_type)
)
SELECT * FROM bucketed
WINDOW b AS (PARTITION BY site_no, series_type, bucket)
QUALIFY ts IN (
    min(ts) OVER b, max(ts) OVER b, first(ts) OVER (b ORDER BY value, ts), first(ts) OVER (b ORDER BY value DESC, ts))
