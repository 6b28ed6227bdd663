SELECT
    CASE grouping(state, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'total' END
        AS area_level,
    state, county, city,
    count(*) AS accidents, count(*) FILTER (severity >= 3) AS severe_accidents, avg(severity) AS mean_severity
FROM ${plans/silver_rows}
GROUP BY ROLLUP (state, county, city)
