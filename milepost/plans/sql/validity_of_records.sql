-- The relation `records`, with `is_valid`.
SELECT *, coalesce(
    id IS NOT NULL AND start_time IS NOT NULL AND severity BETWEEN 1 AND 4
        AND abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND NOT isnan(start_lat + start_lng),
    false
) AS is_valid
FROM records
