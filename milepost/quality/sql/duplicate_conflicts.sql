WITH records AS (SELECT * FROM accident_reports)
SELECT
    id, count(*) AS copies, count(DISTINCT report) AS versions, count(*) FILTER (is_valid) AS valid_copies,
    differing_columns
FROM ${plans/validity_of_records} AS report JOIN ${quality/conflicts_of_records} USING (id)
GROUP BY ALL
