WITH $readings, $events, $peaks,
years AS (
    SELECT site_no,
        if(month(peaks.event_date) >= 11, year(peaks.event_date), year(peaks.event_date) - 1)::INT AS winter_year,
        first(peaks.event_date ORDER BY peak_value DESC, peaks.event_date) AS event_date, max(peak_value) AS stage
    FROM peaks
    WHERE series_type = 'inst_hw' AND peak_value <> -999999
    GROUP BY ALL
),
gaged AS (
    SELECT site_no, count(DISTINCT winter_year)::INT AS n_years FROM readings WHERE series_type = 'inst_hw' GROUP BY ALL
)
SELECT years.*, row_number() OVER (PARTITION BY site_no ORDER BY stage DESC, winter_year)::INT AS stage_rank,
    n_years, stage_rank / (n_years + 1) AS exceedance
FROM years JOIN gaged USING (site_no)
