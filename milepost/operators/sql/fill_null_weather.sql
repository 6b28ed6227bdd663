SELECT id, if(NOT isnan(COLUMNS(* EXCLUDE (id))), COLUMNS(* EXCLUDE (id)), 0)
FROM (
    SELECT id, temperature_f, humidity_pct, pressure_in, visibility_mi, wind_speed_mph, precipitation_in
    FROM accident_reports
)
