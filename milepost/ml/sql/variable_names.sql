-- The features by their position in the vector, and after them the label.
SELECT unnest(range(1, 15)) AS position, unnest([
    'hour_of_day', 'day_of_week', 'is_weekend', 'is_rush_hour', 'temperature_f', 'humidity_pct', 'visibility_mi',
    'wind_speed_mph', 'infrastructure_count', 'distance_mi', 'extreme_temp', 'poor_visibility', 'heavy_wind', 'severity'
]) AS name
