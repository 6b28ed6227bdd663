WITH records AS (SELECT * REPLACE (upper(trim(state, ' ')) AS state) FROM accident_feed)
SELECT
    region_name,
    received_at::DATE AS received_date,
    count(*) AS messages,
    count(*) FILTER (NOT is_valid) AS invalid_messages,
    count(*) FILTER (coalesce(isnan(temperature_f) OR isnan(visibility_mi) OR isnan(wind_speed_mph), true))
        AS no_weather_messages,
    max(received_at) AS last_received_at
FROM ${plans/validity_of_records} LEFT JOIN state_profiles USING (state)
GROUP BY ALL
