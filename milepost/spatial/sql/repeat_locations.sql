WITH gaps AS (
    SELECT *, epoch_us(start_time) - epoch_us(lag(start_time) OVER spot) AS gap_micros
    FROM ${plans/silver_rows}
    WINDOW spot AS (PARTITION BY start_lat, start_lng ORDER BY start_time)
)
SELECT
    start_lat, start_lng, count(*) AS accidents, count(*) FILTER (severity >= 3) AS severe_accidents,
    count(DISTINCT start_time::DATE) AS active_days, min(start_time) AS first_time, max(start_time) AS last_time,
    min(gap_micros) // 1000000 AS shortest_gap_seconds, first(id ORDER BY start_time DESC, id) AS latest_id
FROM gaps
GROUP BY ALL
HAVING accidents > 1
