SELECT
    severity, start_lat, start_lng, state, temperature_f, humidity_pct, visibility_mi, wind_speed_mph, distance_mi, id
FROM accident_reports
