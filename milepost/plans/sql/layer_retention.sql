WITH layers AS (
    SELECT 'bronze' AS layer, start_time FROM accident_reports
    UNION ALL
    SELECT unnest(['silver', 'gold']), start_time FROM ${plans/silver_rows}
)
SELECT
    layer,
    year(start_time)::INT AS year,
    month(start_time)::INT AS month,
    count(*) AS rows_before,
    count(*) FILTER (start_time < TIMESTAMP '2022-09-11') AS rows_archived,
    rows_before - rows_archived AS rows_kept
FROM layers
GROUP BY 1, 2, 3
