WITH $readings
SELECT site_no, winter_year, winter_year || '-' || (winter_year + 1) AS winter,
    row_number() OVER (PARTITION BY site_no ORDER BY winter_year)::INT AS winter_no,
    count(*) FILTER (series_type = 'daily_qw') AS n_daily_qw,
    count(*) FILTER (series_type = 'inst_qw') AS n_inst_qw,
    count(*) FILTER (series_type = 'inst_hw') AS n_inst_hw,
    if(n_inst_qw > 0, 'inst_qw', 'daily_qw') AS stats_source
FROM readings
WHERE in_winter
GROUP BY site_no, winter_year
HAVING n_daily_qw + n_inst_qw > 0
