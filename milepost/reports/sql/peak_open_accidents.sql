WITH timed AS (SELECT id, state, city, start_time, end_time FROM ${plans/silver_rows} WHERE end_time > start_time),
starts AS (
    SELECT
        *,
        (
            SELECT count(*) FROM timed AS other
            WHERE other.state IS NOT DISTINCT FROM own.state AND other.city IS NOT DISTINCT FROM own.city
                AND other.start_time <= own.start_time AND other.end_time > own.start_time
        ) AS open_now,
        greatest(start_time, max(end_time) OVER earlier) AS uncovered_from
    FROM timed AS own
    WINDOW earlier AS (PARTITION BY state, city ORDER BY start_time, id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
)
SELECT
    state, city, count(*) AS accidents, max(open_now) AS peak_open,
    first(start_time ORDER BY open_now DESC, start_time) AS peak_time,
    sum(greatest(epoch_us(end_time) - epoch_us(uncovered_from), 0)) / 60e6 AS busy_minutes
FROM starts
GROUP BY ALL
