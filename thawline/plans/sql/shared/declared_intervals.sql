intervals AS (
    SELECT site_no, series_type, TRY_CAST(declared AS DOUBLE) AS interval_minutes
    FROM (
        SELECT *, json_extract(if(json_valid(body), body, NULL), '$.sampling_interval_minutes') AS declared
        FROM series_sidecars
    )
    WHERE json_type(declared) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(interval_minutes) AND interval_minutes > 0
)
