csv_lines AS (
    SELECT file_path, site_no, series_type, line_no,
        coalesce(fields[time_at], '') AS time_text, fields[value_at] AS text,
        CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?')
            THEN TRY_CAST(time_text AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(text) AS DOUBLE)) THEN TRY_CAST(trim(text) AS DOUBLE) END AS value,
        time_at IS NOT NULL AND value_at IS NOT NULL AND (time_text = '' OR ts IS NOT NULL) AS is_sound
    FROM filled_lines JOIN chosen USING (file_path)
    WHERE line_no > header_no
)
