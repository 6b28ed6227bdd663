WITH flags AS (
    SELECT severity, road_feature, coalesce(is_set, false) AS is_set
    FROM ${plans/silver_rows}
    UNPIVOT INCLUDE NULLS (is_set FOR road_feature IN (
        amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming,
        traffic_signal, turning_loop
    ))
)
SELECT
    road_feature,
    count(*) FILTER (is_set) AS with_count,
    count(*) FILTER (NOT is_set) AS without_count,
    avg((severity >= 3)::INT) FILTER (is_set) AS severe_share_with,
    avg((severity >= 3)::INT) FILTER (NOT is_set) AS severe_share_without,
    severe_share_with / nullif(severe_share_without, 0) AS risk_ratio
FROM (SELECT column_name AS road_feature FROM (DESCRIBE accident_reports) WHERE column_type = 'BOOLEAN')
LEFT JOIN flags USING (road_feature)
GROUP BY road_feature
