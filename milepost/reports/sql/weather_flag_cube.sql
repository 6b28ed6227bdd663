SELECT
    extreme_temp, poor_visibility, heavy_wind, is_rush_hour,
    count(*) AS accidents, avg((severity >= 3)::INT) AS severe_share, avg(severity) AS mean_severity
FROM ${plans/gold_rows}
GROUP BY CUBE (extreme_temp, poor_visibility, heavy_wind, is_rush_hour)
HAVING count(*) > 0
