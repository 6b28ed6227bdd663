SELECT
    state, severity, count(*) AS accidents, avg(minutes) AS mean_minutes, quantile_cont(minutes, 0.5) AS p50_minutes,
    quantile_cont(minutes, 0.9) AS p90_minutes, quantile_cont(minutes, 0.99) AS p99_minutes
FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 60e6 AS minutes FROM ${plans/silver_rows})
WHERE minutes > 0
GROUP BY ALL
