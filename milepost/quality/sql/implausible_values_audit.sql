WITH findings AS (
    SELECT
        id,
        -- DuckDB may settle a comparison from Parquet statistics, which leave NaN out.
        isnan(distance_mi) OR distance_mi NOT BETWEEN 0 AND 500 AS distance_mi_out_of_range,
        temperature_f NOT BETWEEN -50 AND 150 AS temperature_f_out_of_range,
        humidity_pct NOT BETWEEN 0 AND 100 AS humidity_pct_out_of_range,
        visibility_mi NOT BETWEEN 0 AND 100 AS visibility_mi_out_of_range,
        wind_speed_mph NOT BETWEEN 0 AND 200 AS wind_speed_mph_out_of_range,
        start_lat = 0 AND start_lng = 0 AS starts_at_origin,
        end_time < start_time AS ends_before_start,
        end_time > start_time + INTERVAL 7 DAYS AS lasts_too_long
    FROM ${plans/silver_rows}
    -- A row of nulls counts for nothing, but gives every finding a row even if Silver is empty.
    UNION ALL BY NAME SELECT NULL AS id
)
SELECT
    finding,
    count(*) FILTER (applies) AS accidents,
    accidents / nullif(count(id), 0) AS share,
    min(id) FILTER (applies) AS example_id
FROM findings UNPIVOT INCLUDE NULLS (applies FOR finding IN (COLUMNS(* EXCLUDE (id))))
GROUP BY finding
