WITH cleaned AS (SELECT * FROM accident_reports)
SELECT
    id, start_time, hour_of_day, day_of_week, is_weekend, is_rush_hour, extreme_temp, poor_visibility, heavy_wind,
    infrastructure_count, coalesce(temperature_f BETWEEN -50 AND 150, false) AS temp_valid
FROM ${plans/features_of_cleaned}
