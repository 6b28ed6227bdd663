WITH months AS (SELECT state, year, month, count(*) AS accidents FROM ${plans/silver_rows} GROUP BY ALL)
SELECT
    now.*,
    sum(now.accidents) OVER (PARTITION BY now.state, now.year ORDER BY now.month)::BIGINT AS year_to_date,
    coalesce(earlier.accidents, 0) AS prior_year_accidents,
    (now.accidents - earlier.accidents) / earlier.accidents AS growth
FROM months AS now
LEFT JOIN months AS earlier
    ON now.state IS NOT DISTINCT FROM earlier.state AND now.year = earlier.year + 1 AND now.month = earlier.month
