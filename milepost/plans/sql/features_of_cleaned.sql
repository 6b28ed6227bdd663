-- The relation `cleaned`, with the time, weather and road features.
SELECT
    *,
    hour(start_time)::INT AS hour_of_day,
    dayofweek(start_time)::INT + 1 AS day_of_week,
    if(dayname(start_time) IN ('Saturday', 'Sunday'), 1, 0) AS is_weekend,
    if(hour(start_time) IN (7, 8, 9, 16, 17, 18, 19), 1, 0) AS is_rush_hour,
    if(temperature_f < 32 OR temperature_f > 100 OR isnan(temperature_f), 1, 0) AS extreme_temp,
    if(visibility_mi < 2, 1, 0) AS poor_visibility,
    if(wind_speed_mph > 30 OR isnan(wind_speed_mph), 1, 0) AS heavy_wind,
    len(list_filter(
        [amenity, bump, crossing, give_way, junction, railway, roundabout, station, stop, traffic_signal],
        lambda flag: flag
    ))::INT AS infrastructure_count
FROM cleaned
