-- The true numbers behind the estimates of distinct spots.
WITH records AS (SELECT * FROM accident_reports)
SELECT
    CASE grouping(state, year) WHEN 0 THEN 'state_year' WHEN 1 THEN 'state' ELSE 'total' END AS area_level,
    state, year, count(*) AS reports, count(DISTINCT (start_lat, start_lng)) AS spots
FROM ${plans/cleaned_records}
GROUP BY ROLLUP (state, year)
