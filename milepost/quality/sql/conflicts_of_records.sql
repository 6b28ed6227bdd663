-- The repeated ids of the relation `records`, and the columns in which their rows differ.
WITH value_counts AS (
    SELECT id, list_value(1, *COLUMNS(* EXCLUDE (id))) AS counts
    FROM (
        SELECT id, count(DISTINCT [COLUMNS(* EXCLUDE (id))])
        FROM records
        WHERE id IS NOT NULL
        GROUP BY id
        HAVING count(*) > 1
    )
)
SELECT id, coalesce(array_to_string([names[n] FOR n IN range(1, 46) IF counts[n] > 1], ','), '') AS differing_columns
FROM value_counts, ${quality/record_columns}
