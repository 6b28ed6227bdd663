WITH marked AS (
    SELECT *, start_time > lag(start_time) OVER on_street + INTERVAL 30 MINUTE AS is_after_gap
    FROM ${plans/cleaned_feed}
    WHERE state <> '' AND city <> '' AND street <> ''
    WINDOW on_street AS (PARTITION BY state, city, street ORDER BY start_time)
),
numbered AS (
    SELECT *, count(*) FILTER (is_after_gap) OVER (PARTITION BY state, city, street ORDER BY start_time) AS episode
    FROM marked
)
SELECT
    state, city, street, min(start_time) AS first_time, max(start_time) AS last_time, count(*) AS reports,
    max(severity) AS max_severity
FROM numbered
GROUP BY state, city, street, episode
