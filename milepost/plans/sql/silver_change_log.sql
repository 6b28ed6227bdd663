WITH before AS (SELECT * EXCLUDE (year, month, temp_valid) FROM ${plans/silver_rows}),
after AS (SELECT * EXCLUDE (year, month, temp_valid, received_at) FROM ${streaming/stream_silver_upsert}),
records AS (SELECT * FROM before UNION ALL SELECT * FROM after)
SELECT
    after.id,
    if(before.id IS NULL, 'insert', 'update') AS change_kind,
    differing_columns AS changed_columns,
    before.severity AS old_severity,
    after.severity AS new_severity,
    before.start_time AS old_start_time,
    after.start_time AS new_start_time
FROM after
LEFT JOIN before ON before.id = after.id
LEFT JOIN ${quality/conflicts_of_records} AS conflicts ON conflicts.id = after.id
WHERE differing_columns IS DISTINCT FROM ''
