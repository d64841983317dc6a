WITH $readings, $events,
years AS (
    SELECT site_no, series_type, winter_year, count(*) AS n_values,
        first(ts ORDER BY value DESC, ts) AS peak_ts, max(value) AS peak_value
    FROM readings
    WHERE series_type IN ('daily_qw', 'inst_qw') AND value IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY site_no, series_type ORDER BY peak_value DESC, winter_year)::INT AS peak_rank,
    (count(*) OVER (PARTITION BY site_no, series_type) + 1) / peak_rank AS return_years,
    EXISTS (FROM breakups b WHERE b.site_no = years.site_no AND abs(event_date - peak_ts::DATE) <= 5) AS at_breakup
FROM years
