WITH RECURSIVE cleaned AS ${plans/silver_rows},
items AS (
    SELECT id, severity, item
    FROM ${plans/features_of_cleaned}
    UNPIVOT (is_set FOR item IN (
        amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming,
        traffic_signal, turning_loop, is_weekend, is_rush_hour, extreme_temp, poor_visibility, heavy_wind
    ))
    WHERE is_set::BOOLEAN
),
subsets AS (
    SELECT id, severity, item, item AS conditions, 1 AS condition_count FROM items
    UNION ALL
    SELECT items.*, conditions || ',' || items.item, condition_count + 1
    FROM subsets JOIN items ON items.id = subsets.id AND items.item > subsets.item
)
SELECT conditions, condition_count, count(*) AS accidents, avg((severity >= 3)::INT) AS severe_share
FROM subsets
GROUP BY ALL
HAVING accidents * 200 >= (SELECT count(*) FROM cleaned)
