WITH records AS (SELECT * EXCLUDE (received_at) FROM accident_feed),
cleaned AS ${plans/silver_of_records},
gold AS ${plans/gold_of_cleaned},
vectors AS (
    SELECT false AS is_recent, features FROM ${ml/ml_training_vectors}
    UNION ALL
    SELECT true, features FROM ${ml/vectors_of_gold}
),
gaps AS (
    SELECT name AS feature, is_recent, features[position] AS value, abs(
        count(*) FILTER (is_recent) OVER so_far / nullif(count(*) FILTER (is_recent) OVER whole, 0)
        - count(*) FILTER (NOT is_recent) OVER so_far / nullif(count(*) FILTER (NOT is_recent) OVER whole, 0)
    ) AS gap
    FROM ${ml/variable_names} LEFT JOIN vectors ON true
    WHERE name <> 'severity'
    WINDOW whole AS (PARTITION BY name), so_far AS (PARTITION BY name ORDER BY features[position])
)
SELECT
    feature, count(*) FILTER (NOT is_recent) AS history_rows, count(*) FILTER (is_recent) AS recent_rows,
    avg(value) FILTER (NOT is_recent) AS history_mean, avg(value) FILTER (is_recent) AS recent_mean, max(gap) AS max_gap
FROM gaps
GROUP BY ALL
