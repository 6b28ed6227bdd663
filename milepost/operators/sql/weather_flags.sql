WITH cleaned AS (SELECT * FROM accident_reports)
SELECT id, temperature_f, visibility_mi, wind_speed_mph, extreme_temp, poor_visibility, heavy_wind
FROM ${plans/features_of_cleaned}
