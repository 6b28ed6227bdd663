-- The data lines of all files as records, with their file and line number.
WITH bound_lines AS (
    SELECT *, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AS time_pattern
    FROM ${sources/split_lines}
    WHERE NOT is_header
)
SELECT * FROM ${sources/records_of_bound_lines}
