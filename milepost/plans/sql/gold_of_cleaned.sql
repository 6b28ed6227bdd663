-- The relation `cleaned` as Gold rows, without the processing time.
SELECT
    severity, hour_of_day, day_of_week, is_weekend, is_rush_hour, start_lat, start_lng, state, temperature_f,
    humidity_pct, visibility_mi, wind_speed_mph, extreme_temp, poor_visibility, heavy_wind, infrastructure_count,
    distance_mi, id, year, month, COLUMNS('^(start_time|received_at)$')
FROM ${plans/features_of_cleaned}
