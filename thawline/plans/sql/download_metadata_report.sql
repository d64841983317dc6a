WITH $responses,
steps AS (
    SELECT response_id, service, ts, row_number() OVER w AS position, lag(ts) OVER w AS previous,
        (epoch_us(ts) - epoch_us(previous)) / 6e7 AS gap
    FROM records
    WINDOW w AS (PARTITION BY response_id ORDER BY ts, record_no)
),
compared AS (
    SELECT *, lag(if(gap <= 120, gap, NULL) IGNORE NULLS) OVER (PARTITION BY response_id ORDER BY position) AS earlier,
        position >= 3 AND service <> 'dv' AS is_listed
    FROM steps
),
measured AS (
    SELECT response_id, count(*) AS n, (epoch_us(max(ts)) - epoch_us(min(ts))) / 6e7 AS span,
        if(service = 'dv', 1440, median(gap) FILTER (gap <= 120)) AS sampling,
        list(strftime(previous, '%Y-%m-%d %H:%M:%S') || ' to ' || strftime(ts, '%Y-%m-%d %H:%M:%S') ORDER BY position)
            FILTER (is_listed AND gap > 120) AS outages,
        list({start_ts: previous, end_ts: ts, interval_minutes: gap} ORDER BY position)
            FILTER (is_listed AND gap <= 120 AND gap IS DISTINCT FROM earlier) AS changes
    FROM compared
    GROUP BY response_id, service
)
SELECT response_id, site_no, param_cd, service, start_date, end_date,
    round_even(100 * n / (span / nullif(sampling, 0) + 1), 2) AS completeness_percent,
    round_even(sampling, 2) AS sampling_interval_minutes,
    coalesce(outages, []) AS major_gaps, coalesce(changes, []) AS interval_changes
FROM measured JOIN responses USING (response_id)
