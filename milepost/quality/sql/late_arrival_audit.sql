WITH lags AS (
    SELECT received_at, start_time, epoch_us(max(start_time) OVER earlier) - epoch_us(start_time) AS lag_micros
    FROM accident_feed
    WINDOW earlier AS (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT
    received_at::DATE AS received_date,
    count(*) AS messages,
    count(*) FILTER (start_time IS NULL) AS undated,
    count(*) FILTER (lag_micros > 3600e6) AS late_messages,
    max(lag_micros // 1000000) FILTER (lag_micros > 3600e6) AS max_lag_seconds
FROM lags
GROUP BY ALL
