-- The names of the record columns, as one list.
SELECT list(column_name) AS names FROM (DESCRIBE accident_reports)
