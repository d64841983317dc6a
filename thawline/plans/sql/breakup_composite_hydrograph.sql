WITH $readings, $events, $peaks,
contributions AS (
    SELECT site_no, series_type, event_date, floor((epoch_us(ts) - epoch_us(peak_ts)) / 3.6e9)::INT AS offset_hours,
        avg(q_over_qp) AS ratio
    FROM peak_windows
    WHERE series_type IN ('daily_qw', 'inst_qw') AND peak_value > 0 AND value IS NOT NULL
    GROUP BY ALL
)
SELECT site_no, series_type, offset_hours, count(*) AS n_events, avg(ratio) AS mean_ratio,
    quantile_cont(ratio, 0.25) AS p25_ratio, median(ratio) AS median_ratio, quantile_cont(ratio, 0.75) AS p75_ratio
FROM contributions
GROUP BY ALL
