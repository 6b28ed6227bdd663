WITH chosen AS (
    SELECT
        id, start_time, upper(trim(state, ' ')) AS state,
        temperature_f, humidity_pct, pressure_in, visibility_mi, wind_speed_mph, precipitation_in
    FROM accident_reports
),
finite AS (
    SELECT id, start_time, state, if(isfinite(COLUMNS('_(?:f|pct|in|mi|mph)$')), COLUMNS('_(?:f|pct|in|mi|mph)$'), NULL)
    FROM chosen
)
SELECT
    id, start_time, state,
    coalesce(
        COLUMNS('_(?:f|pct|in|mi|mph)$'),
        CASE WHEN state IS NOT NULL AND start_time IS NOT NULL THEN
            median(COLUMNS('_(?:f|pct|in|mi|mph)$')) OVER (PARTITION BY state, month(start_time))
        END,
        median(COLUMNS('_(?:f|pct|in|mi|mph)$')) OVER (),
        0
    ),
    6 - list_count([temperature_f, humidity_pct, pressure_in, visibility_mi, wind_speed_mph, precipitation_in])::INT
        AS filled_count
FROM finite
