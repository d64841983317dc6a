readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(raw_value) AS DOUBLE)) THEN TRY_CAST(trim(raw_value) AS DOUBLE) END AS value,
        raw_value IS NOT DISTINCT FROM 'Ice' AS is_ice,
        if(month(ts) >= 11, year(ts), year(ts) - 1)::INT AS winter_year,
        month(ts) NOT BETWEEN 4 AND 10 AS in_winter
    FROM gage_readings
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_no, series_type, ts ORDER BY reading_id DESC) = 1
)
