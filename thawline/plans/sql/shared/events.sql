dated_lines AS (
    SELECT site_no, line_no,
        trim(line_text, ' ' || chr(9) || chr(10) || chr(13)) AS trimmed,
        CASE WHEN regexp_full_match(trimmed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND trimmed NOT LIKE '0000%'
            THEN TRY_CAST(trimmed AS DATE) END AS event_date
    FROM breakup_lines
),
breakups AS (SELECT DISTINCT site_no, event_date FROM dated_lines WHERE event_date IS NOT NULL)
