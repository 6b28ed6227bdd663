WITH present AS (
    SELECT
        id, start_time, airport_code, weather_timestamp,
        if(isnan(temperature_f), NULL, temperature_f) AS temperature,
        if(isnan(visibility_mi), NULL, visibility_mi) AS visibility,
        if(isnan(wind_speed_mph), NULL, wind_speed_mph) AS wind
    FROM accident_reports
)
SELECT
    id, start_time, airport_code,
    coalesce(own.temperature, seen.temperature) AS temperature_f,
    coalesce(own.visibility, seen.visibility) AS visibility_mi,
    coalesce(own.wind, seen.wind) AS wind_speed_mph,
    (list_count([temperature_f, visibility_mi, wind_speed_mph])
        - list_count([own.temperature, own.visibility, own.wind]))::INT AS filled_count
FROM present AS own, LATERAL (
    SELECT
        any_value(other.temperature ORDER BY other.weather_timestamp DESC, other.temperature) AS temperature,
        any_value(other.visibility ORDER BY other.weather_timestamp DESC, other.visibility) AS visibility,
        any_value(other.wind ORDER BY other.weather_timestamp DESC, other.wind) AS wind
    FROM present AS other
    WHERE other.airport_code = own.airport_code
        AND other.weather_timestamp BETWEEN own.start_time - INTERVAL 6 HOUR AND own.start_time
) AS seen
