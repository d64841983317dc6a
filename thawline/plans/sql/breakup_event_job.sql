WITH lines AS (
    SELECT site_no, series_type, string_split(unnest(texts), ',') AS fields,
        generate_subscripts(texts, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS texts FROM plain_exports)
    WHERE len(string_split(texts[1], ',')) = 2
),
readings AS (
    SELECT site_no, series_type, line_no, TRY_CAST(fields[1][:19] AS TIMESTAMP) AS ts,
        CASE WHEN regexp_full_match(fields[2], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(fields[2]) AS DOUBLE)) THEN TRY_CAST(trim(fields[2]) AS DOUBLE) END AS value
    FROM lines
    WHERE line_no > 1 AND regexp_full_match(fields[1],
        '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?)?')
),
$events, $peaks
SELECT site_no, series_type, event_date, line_no, ts, value, q_over_qp, dq FROM peak_windows
