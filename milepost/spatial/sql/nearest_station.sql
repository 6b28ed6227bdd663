SELECT
    id,
    accident.airport_code,
    listing.airport_code AS nearest_code,
    CASE WHEN listing.airport_code IS NOT NULL THEN 2 * 3958.8 * asin(least(1, sqrt(
        pow(sin(radians(station_lat - start_lat) / 2), 2)
        + cos(radians(start_lat)) * cos(radians(station_lat)) * pow(sin(radians(station_lng - start_lng) / 2), 2)
    ))) END AS nearest_miles,
    coalesce(accident.airport_code = listing.airport_code, false) AS code_matches
FROM ${plans/silver_rows} AS accident
LEFT JOIN weather_stations AS listing ON abs(station_lat) <= 90 AND abs(station_lng) <= 180
QUALIFY row_number() OVER (PARTITION BY id ORDER BY nearest_miles, nearest_code) = 1
