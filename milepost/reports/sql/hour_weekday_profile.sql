SELECT
    day_of_week::INT AS day_of_week,
    hour_of_day::INT AS hour_of_day,
    count(*) FILTER (severity = 1) AS severity_1,
    count(*) FILTER (severity = 2) AS severity_2,
    count(*) FILTER (severity = 3) AS severity_3,
    count(*) FILTER (severity = 4) AS severity_4,
    count(id) AS accidents,
    count(id) / nullif(sum(count(id)) OVER (), 0) AS week_share
FROM (SELECT * FROM range(1, 8) AS days(day_of_week), range(24) AS hours(hour_of_day))
LEFT JOIN ${plans/gold_rows} USING (day_of_week, hour_of_day)
GROUP BY 1, 2
