-- Silver without its processing time.
WITH records AS (SELECT * FROM accident_reports)
SELECT * FROM ${plans/silver_of_records}
