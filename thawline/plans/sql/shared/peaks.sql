peaks AS (
    SELECT site_no, series_type, event_date,
        first(ts ORDER BY value DESC NULLS LAST, ts) AS peak_ts, max(value) AS peak_value
    FROM breakups JOIN readings USING (site_no)
    WHERE ts BETWEEN event_date - INTERVAL 1 DAY AND event_date + INTERVAL 1 DAY
    GROUP BY ALL
    HAVING bool_or(ts::DATE = event_date) AND count(value) > 0
),
peak_windows AS (
    SELECT *,
        value / nullif(peak_value, 0) AS q_over_qp,
        value - min(value) OVER (PARTITION BY site_no, series_type, event_date) AS dq
    FROM peaks JOIN readings USING (site_no, series_type)
    WHERE ts BETWEEN peak_ts - INTERVAL 5 DAY AND peak_ts + INTERVAL 5 DAY
)
