WITH $readings, $events,
days AS (
    SELECT site_no, ts::DATE AS day, bool_or(is_ice) AS iced, max(value) AS max_flow
    FROM readings WHERE series_type IN ('daily_qw', 'inst_qw') GROUP BY ALL
),
covers AS (
    SELECT site_no, max(day) + 1 AS day, count(*)::INT AS ice_days
    FROM (SELECT *, day - row_number() OVER (PARTITION BY site_no ORDER BY day)::INT AS cover FROM days WHERE iced)
    GROUP BY site_no, cover
)
SELECT site_no, day AS candidate_date, ice_days, max_flow, (
    SELECT event_date FROM breakups b WHERE b.site_no = days.site_no AND abs(event_date - days.day) <= 3
    ORDER BY abs(event_date - days.day), event_date LIMIT 1) AS listed_date
FROM days JOIN covers USING (site_no, day)
WHERE ice_days >= 5 AND max_flow IS NOT NULL
