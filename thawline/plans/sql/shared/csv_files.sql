filled_lines AS (
    SELECT *, string_split(line, ',') AS fields,
        min(if(line LIKE '#%', NULL, line_no)) OVER (PARTITION BY file_path) AS header_no
    FROM (
        SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_path, regexp_split_to_array(body, '\r?\n') AS lines FROM series_files)
    )
    WHERE regexp_matches(line, '[^ \t\r]')
),
headers AS (
    SELECT file_path, site_no, series_type, fields AS header,
        list_position(header, 'Date & Time') AS standard_time, list_position(header, value_name) AS standard_value,
        list_max(list_transform(header, lambda name, i: if(name LIKE '%Date%', i, NULL))) AS detected_time,
        list_max(list_transform(header, lambda name, i: if(
            name NOT LIKE '%Date%'
                AND (name LIKE '%Discharge%' OR name LIKE '%Gage Height%'), i, NULL))) AS detected_value
    FROM series_files
    LEFT JOIN series_kinds USING (series_type)
    LEFT JOIN (SELECT * FROM filled_lines WHERE line_no = header_no) USING (file_path)
)
