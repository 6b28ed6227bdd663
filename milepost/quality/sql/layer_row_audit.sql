WITH records AS (SELECT * FROM accident_reports),
entries AS (
    SELECT start_time, if(is_valid, 'valid', 'invalid') AS kind FROM ${plans/validity_of_records}
    UNION ALL SELECT start_time, 'silver' FROM ${plans/silver_rows}
    UNION ALL SELECT start_time, 'gold' FROM ${plans/gold_rows}
)
SELECT
    year(start_time)::INT AS year,
    month(start_time)::INT AS month,
    count(*) FILTER (kind IN ('valid', 'invalid')) AS bronze_rows,
    count(*) FILTER (kind = 'invalid') AS invalid_rows,
    count(*) FILTER (kind = 'valid') - count(*) FILTER (kind = 'silver') AS duplicate_rows,
    count(*) FILTER (kind = 'silver') AS silver_rows,
    count(*) FILTER (kind = 'gold') AS gold_rows
FROM entries
GROUP BY ALL
