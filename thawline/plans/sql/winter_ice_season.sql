WITH $readings,
days AS (
    SELECT site_no, winter_year, ts::DATE AS day, bool_or(is_ice) AS iced
    FROM readings WHERE in_winter AND series_type IN ('daily_qw', 'inst_qw') GROUP BY ALL
),
covers AS (
    SELECT *, count(cover) OVER (PARTITION BY site_no, cover) AS cover_days
    FROM (SELECT *, if(iced, day - row_number() OVER (PARTITION BY site_no, iced ORDER BY day)::INT, NULL) AS cover
        FROM days)
)
SELECT site_no, winter_year, count(*)::INT AS observed_days, count(cover)::INT AS ice_days,
    min(day) FILTER (iced) AS first_ice, max(day) FILTER (iced) AS last_ice,
    count(DISTINCT cover)::INT AS n_covers, max(cover_days)::INT AS longest_cover_days
FROM covers
GROUP BY ALL
