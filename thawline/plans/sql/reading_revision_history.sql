WITH versions AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(raw_value) AS DOUBLE)) THEN TRY_CAST(trim(raw_value) AS DOUBLE) END AS value
    FROM (SELECT DISTINCT * FROM gage_readings WHERE ts IS NOT NULL)
    WINDOW w AS (PARTITION BY site_no, series_type, ts ORDER BY reading_id)
    QUALIFY row_number() OVER w = 1 OR raw_value IS DISTINCT FROM lag(raw_value) OVER w
)
SELECT site_no, series_type, ts, (row_number() OVER v)::INT AS version_no, reading_id, raw_value,
    loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to, value - lag(value) OVER v AS value_change
FROM versions
WINDOW v AS (PARTITION BY site_no, series_type, ts ORDER BY reading_id)
QUALIFY count(*) OVER (PARTITION BY site_no, series_type, ts) > 1
