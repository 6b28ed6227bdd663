-- The accidents in every occupied cell of a hundredth of a degree.
SELECT
    floor(start_lat * 100)::INT AS cell_y, floor(start_lng * 100)::INT AS cell_x,
    count(*) AS accidents, count(*) FILTER (severity >= 3) AS severe_accidents
FROM ${plans/silver_rows}
GROUP BY ALL
