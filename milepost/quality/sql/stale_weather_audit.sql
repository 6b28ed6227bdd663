SELECT
    upper(trim(state, ' ')) AS state,
    count(*) AS reports,
    count(*) FILTER (start_time IS NULL OR weather_timestamp IS NULL) AS undated,
    count(*) FILTER (weather_timestamp < start_time - INTERVAL 2 HOUR) AS too_early,
    count(*) FILTER (weather_timestamp > start_time + INTERVAL 2 HOUR) AS too_late,
    (too_early + too_late) / nullif(reports - undated, 0) AS stale_share
FROM accident_reports
GROUP BY 1
