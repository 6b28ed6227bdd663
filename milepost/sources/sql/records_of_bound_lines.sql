-- Reads the `cells` of the relation `bound_lines` as a record. Times must match its `time_pattern`.
WITH readings AS (
    SELECT
        *,
        list_transform(cells, lambda c: nullif(c, '')) AS s,
        list_transform(cells, lambda c: CASE WHEN regexp_full_match(c, '[+-]?\d+') THEN try_cast(c AS INT) END) AS i,
        list_transform(cells, lambda c: try_cast(c AS DOUBLE)) AS d,
        list_transform(cells, lambda c: CASE lower(c) WHEN 'true' THEN true WHEN 'false' THEN false END) AS b,
        list_transform(
            cells, lambda c: CASE WHEN regexp_full_match(c, time_pattern) THEN try_cast(c[:26] AS TIMESTAMP) END
        ) AS t
    FROM bound_lines
)
SELECT
    s[1] AS id, i[2] AS severity, t[3] AS start_time, t[4] AS end_time,
    d[5] AS start_lat, d[6] AS start_lng, d[7] AS end_lat, d[8] AS end_lng, d[9] AS distance_mi,
    s[10] AS description, s[11] AS street, s[12] AS city, s[13] AS county, s[14] AS state, s[15] AS zipcode,
    s[16] AS country, s[17] AS timezone, s[18] AS airport_code, t[19] AS weather_timestamp,
    d[20] AS temperature_f, d[21] AS wind_chill_f, d[22] AS humidity_pct, d[23] AS pressure_in,
    d[24] AS visibility_mi, s[25] AS wind_direction, d[26] AS wind_speed_mph, d[27] AS precipitation_in,
    s[28] AS weather_condition, b[29] AS amenity, b[30] AS bump, b[31] AS crossing, b[32] AS give_way,
    b[33] AS junction, b[34] AS no_exit, b[35] AS railway, b[36] AS roundabout, b[37] AS station, b[38] AS stop,
    b[39] AS traffic_calming, b[40] AS traffic_signal, b[41] AS turning_loop, s[42] AS sunrise_sunset,
    s[43] AS civil_twilight, s[44] AS nautical_twilight, s[45] AS astronomical_twilight,
    file_name AS source_file, line_no
FROM readings
