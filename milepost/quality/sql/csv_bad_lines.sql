WITH loaded AS (
    SELECT source_file AS file_name, line_no, list_value(*COLUMNS(* EXCLUDE (source_file, line_no))) AS is_null
    FROM (
        SELECT source_file, line_no, COLUMNS(* EXCLUDE (source_file, line_no)) IS NULL
        FROM ${sources/records_by_position}
    )
)
SELECT
    file_name,
    line_no,
    len(cells)::INT AS cell_count,
    coalesce(array_to_string([names[n] FOR n IN range(1, 46) IF cells[n] <> '' AND is_null[n]], ','), '')
        AS bad_columns,
    line_text
FROM ${sources/split_lines} JOIN loaded USING (file_name, line_no), ${quality/record_columns}
WHERE file_name LIKE '%.csv' AND (cell_count <> 45 OR bad_columns <> '')
