-- Per hour and state, the reports that came on time and so must be counted, and all that may be.
SELECT hour_start, state, count(*) FILTER (is_on_time) AS on_time_reports, count(*) AS all_reports
FROM (
    SELECT
        date_trunc('hour', start_time) AS hour_start,
        upper(trim(state, ' ')) AS state,
        start_time > max(start_time) OVER (ORDER BY received_at) - INTERVAL 1 HOUR AS is_on_time
    FROM accident_feed
    WHERE start_time IS NOT NULL
)
GROUP BY ALL
