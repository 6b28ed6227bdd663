-- The valid rows of the relation `records`, cleaned, with the columns that Silver adds.
SELECT
    *, year(start_time)::INT AS year, month(start_time)::INT AS month, temperature_f BETWEEN -50 AND 150 AS temp_valid
FROM (
    SELECT * EXCLUDE (is_valid) REPLACE (
        trim(street, ' ') AS street,
        trim(city, ' ') AS city,
        trim(county, ' ') AS county,
        trim(timezone, ' ') AS timezone,
        upper(trim(state, ' ')) AS state,
        upper(trim(country, ' ')) AS country,
        if(NOT isnan(temperature_f), temperature_f, 0) AS temperature_f,
        if(NOT isnan(humidity_pct), humidity_pct, 0) AS humidity_pct,
        if(NOT isnan(pressure_in), pressure_in, 0) AS pressure_in,
        if(NOT isnan(visibility_mi), visibility_mi, 0) AS visibility_mi,
        if(NOT isnan(wind_speed_mph), wind_speed_mph, 0) AS wind_speed_mph,
        if(NOT isnan(precipitation_in), precipitation_in, 0) AS precipitation_in
    )
    FROM ${plans/validity_of_records}
    WHERE is_valid
)
