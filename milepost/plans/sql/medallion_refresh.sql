WITH records AS ${sources/csv_scan_typed},
gold AS ${plans/silver_of_records},
sizes AS (
    SELECT
        (SELECT count(*) FROM records) AS loaded,
        (SELECT count(*) FROM gold) AS kept,
        (SELECT count(*) FROM ${ml/complete_of_gold}) AS complete
)
SELECT *, rows_in - rows_out AS rows_removed
FROM (
    SELECT
        unnest(['bronze', 'silver', 'gold', 'model']) AS stage,
        unnest([loaded, loaded, kept, kept]) AS rows_in,
        unnest([loaded, kept, kept, complete]) AS rows_out
    FROM sizes
)
