WITH unseen AS (SELECT * EXCLUDE (received_at) FROM accident_feed EXCEPT SELECT * FROM accident_reports)
SELECT
    year(start_time)::INT AS year,
    month(start_time)::INT AS month,
    count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added,
    count(*) AS rows_after,
    bool_or(is_added) AS touched
FROM (SELECT start_time, false AS is_added FROM accident_reports UNION ALL SELECT start_time, true FROM unseen)
GROUP BY ALL
