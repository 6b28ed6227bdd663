WITH cells AS (
    SELECT column_name, unnest(cell)
    FROM (
        UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM accident_reports)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
),
valued AS (SELECT *, CASE WHEN kind IN ('INTEGER', 'DOUBLE') THEN text::DOUBLE + 0 END AS number FROM cells)
SELECT
    column_name,
    count(kind) AS row_count,
    count(kind) - count(text) AS null_count,
    count(*) FILTER (isnan(number)) AS nan_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count,
    count(DISTINCT text) FILTER (number IS NULL) + count(DISTINCT nullif(number, 'NaN')) AS distinct_count,
    min(nullif(number, 'NaN')) AS min_value,
    max(nullif(number, 'NaN')) AS max_value
FROM (SELECT column_name FROM (DESCRIBE accident_reports)) LEFT JOIN valued USING (column_name)
GROUP BY ALL
