SELECT *, CASE
    WHEN id IS NULL OR severity IS NULL OR start_time IS NULL
        OR coalesce(isnan(start_lat), true) OR coalesce(isnan(start_lng), true) THEN 'missing_critical'
    WHEN severity NOT BETWEEN 1 AND 4 THEN 'bad_severity'
    WHEN abs(start_lat) > 90 OR abs(start_lng) > 180 THEN 'bad_coordinates'
    ELSE 'duplicate'
END AS reason
FROM (
    SELECT id, severity, start_time, start_lat, start_lng FROM accident_reports
    EXCEPT ALL
    SELECT id, severity, start_time, start_lat, start_lng FROM ${plans/silver_rows}
)
