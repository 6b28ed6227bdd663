SELECT
    state, city, time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(15 * quarters_back) AS window_start,
    count(DISTINCT id) AS accidents, max(severity) AS max_severity
FROM ${plans/cleaned_feed}, range(4) AS windows(quarters_back)
WHERE state <> '' AND city <> ''
GROUP BY ALL
HAVING accidents >= 3
