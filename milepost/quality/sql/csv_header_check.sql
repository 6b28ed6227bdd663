WITH files AS (
    SELECT file_name, [lower(cell) FOR cell IN arg_min(cells, line_no)] AS names, count(*) - 1 AS data_lines
    FROM ${sources/split_lines}
    GROUP BY file_name
)
SELECT
    file_name,
    len(names)::INT AS column_count,
    [n FOR n IN range(1, 47) IF names[n] IS DISTINCT FROM standard[n]][1]::INT AS first_mismatch,
    names = standard AS header_ok,
    len([name FOR name IN standard IF NOT list_contains(names, name)])::INT AS missing_count,
    len([name FOR name IN names IF NOT list_contains(standard, name)])::INT AS unknown_count,
    data_lines
FROM files, ${sources/standard_names}
