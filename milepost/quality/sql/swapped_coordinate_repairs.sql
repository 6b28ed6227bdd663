SELECT
    id,
    start_lng AS repaired_lat,
    start_lat AS repaired_lng,
    min(2 * 3958.8 * asin(least(1, sqrt(
        pow(sin(radians(station_lat - start_lng) / 2), 2)
        + cos(radians(start_lng)) * cos(radians(station_lat)) * pow(sin(radians(station_lng - start_lat) / 2), 2)
    )))) AS station_miles
FROM accident_reports JOIN weather_stations USING (airport_code)
WHERE id IS NOT NULL AND start_time IS NOT NULL AND severity BETWEEN 1 AND 4
    AND abs(start_lat) > 90 AND abs(start_lat) <= 180 AND abs(start_lng) <= 90
    AND abs(station_lat) <= 90 AND abs(station_lng) <= 180
    AND NOT isnan(start_lat + start_lng + station_lat + station_lng)
GROUP BY ALL
HAVING station_miles <= 100
