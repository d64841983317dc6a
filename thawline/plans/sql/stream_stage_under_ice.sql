WITH $readings
SELECT site_no, ts::DATE AS stage_date, count(*) AS n_instants, min(value) AS min_stage, max(value) AS max_stage,
    last(value ORDER BY ts) AS last_stage
FROM (FROM readings WHERE series_type = 'inst_hw' AND value <> -999999)
SEMI JOIN (FROM readings WHERE series_type = 'inst_qw' AND is_ice) USING (site_no, ts)
GROUP BY ALL
