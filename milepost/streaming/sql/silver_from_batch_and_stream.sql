-- The empty file name makes a batch row win over an equal streamed one.
WITH records AS (
    SELECT *, '' AS source_file FROM accident_reports
    UNION ALL
    SELECT * EXCLUDE (line_no) FROM ${sources/records_by_position}
)
SELECT * EXCLUDE (source_file), nullif(source_file, '') AS source_file FROM ${plans/silver_of_records}
