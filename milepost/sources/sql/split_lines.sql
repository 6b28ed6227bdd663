-- Every line that is not blank, with its cells unquoted, and whether it is its file's header.
SELECT
    *,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g') ELSE cell END
    ) AS cells
FROM landing_lines
WHERE regexp_matches(line_text, '[^\x00-\x20]')
