-- The complete rows of the relation `gold`. The other features are whole numbers and never null.
SELECT * FROM gold
WHERE isfinite(temperature_f) AND isfinite(humidity_pct) AND isfinite(visibility_mi) AND isfinite(wind_speed_mph)
    AND isfinite(distance_mi)
