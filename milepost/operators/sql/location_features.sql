-- Very small and very large numbers are written with an exponent, in the fewest digits that read back the same.
SELECT
    id, start_lat, start_lng, end_lat, end_lng,
    coalesce(array_to_string([
        CASE
            WHEN isnan(x) THEN 'NaN'
            WHEN isinf(x) THEN replace(x::VARCHAR, 'inf', 'Infinity')
            WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
            ELSE regexp_replace(
                [text FOR text IN [printf('%.' || n || 'E', x) FOR n IN range(1, 17)] IF text::DOUBLE = x][1],
                'E\+?(-?)0*', 'E\1'
            )
        END
        FOR x IN [start_lat, start_lng] IF x IS NOT NULL
    ], ','), '') AS lat_lng,
    CASE
        WHEN end_lat IS NULL OR end_lng IS NULL THEN 0
        ELSE sqrt(pow(end_lat - start_lat, 2) + pow(end_lng - start_lng, 2))
    END AS distance_moved
FROM accident_reports
