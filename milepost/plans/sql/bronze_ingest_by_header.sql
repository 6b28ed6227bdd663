WITH lines AS (SELECT * FROM ${sources/split_lines} WHERE file_name LIKE '%.csv'),
layouts AS (
    SELECT file_name, [list_position([lower(cell) FOR cell IN cells], name) FOR name IN standard] AS positions
    FROM lines, ${sources/standard_names}
    WHERE is_header
),
bound_lines AS (
    SELECT
        file_name, line_no, [lines.cells[position] FOR position IN positions] AS cells,
        '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?' AS time_pattern
    FROM lines JOIN layouts USING (file_name)
    WHERE NOT is_header
)
SELECT * EXCLUDE (source_file, line_no), year(start_time)::INT AS year, month(start_time)::INT AS month, source_file
FROM ${sources/records_of_bound_lines}
