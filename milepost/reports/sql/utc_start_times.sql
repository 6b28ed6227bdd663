-- Of the offsets a day earlier and a day later, the later applies only if the clock has changed by either reading.
WITH zoned AS (
    SELECT id, start_time, timezone, name AS zone, timezone('UTC', start_time) AS as_if_utc
    FROM ${plans/silver_rows} LEFT JOIN pg_timezone_names() ON name = timezone
),
offsets AS (
    SELECT
        *,
        epoch(timezone(zone, as_if_utc - INTERVAL 24 HOUR) - (start_time - INTERVAL 24 HOUR)) AS old_offset,
        epoch(timezone(zone, as_if_utc + INTERVAL 24 HOUR) - (start_time + INTERVAL 24 HOUR)) AS new_offset
    FROM zoned
),
earliest AS (SELECT *, to_seconds(greatest(old_offset, new_offset)) AS shift FROM offsets),
settled AS (
    SELECT *, epoch(timezone(zone, as_if_utc - shift) - (start_time - shift))::INT AS offset_seconds FROM earliest
)
SELECT id, start_time, timezone, start_time - to_seconds(offset_seconds) AS start_utc, offset_seconds FROM settled
