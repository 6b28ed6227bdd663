-- Each state's finite values of each reading, in ascending order.
SELECT upper(trim(state, ' ')) AS state, reading, list(value ORDER BY value) AS ascending
FROM accident_reports
UNPIVOT (
    value FOR reading IN (temperature_f, humidity_pct, pressure_in, visibility_mi, wind_speed_mph, precipitation_in)
)
WHERE isfinite(value)
GROUP BY 1, 2
