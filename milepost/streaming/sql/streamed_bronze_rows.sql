-- Streamed Bronze without its load time.
SELECT * EXCLUDE (line_no), year(start_time)::INT AS year, month(start_time)::INT AS month
FROM ${sources/records_by_position}
