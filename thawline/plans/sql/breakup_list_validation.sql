WITH $events
SELECT site_no, line_no,
    CASE WHEN coalesce(trimmed, '') = '' THEN 'blank'
        WHEN trimmed LIKE '#%' THEN 'comment'
        WHEN event_date IS NULL THEN 'invalid'
        WHEN line_no > min(line_no) OVER (PARTITION BY site_no, event_date) THEN 'repeat'
        ELSE 'ok' END AS status,
    event_date
FROM dated_lines
