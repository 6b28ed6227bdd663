WITH silver AS ${plans/silver_rows}
SELECT
    coalesce(nullif(lower(trim(weather_condition, ' ')), ''), 'unknown') AS weather_label,
    coalesce(nullif(lower(trim(sunrise_sunset, ' ')), ''), 'unknown') AS daylight,
    count(*) AS accidents,
    avg((severity >= 3)::INT) AS severe_share,
    severe_share / (SELECT nullif(avg((severity >= 3)::INT), 0) FROM silver) AS severe_lift
FROM silver
GROUP BY 1, 2
