SELECT
    state, year, state_name, region_name, accidents,
    CASE WHEN population > 0 THEN accidents * 100000 / population END AS per_100k,
    CASE WHEN per_100k IS NOT NULL AND region_name IS NOT NULL THEN
        rank() OVER (PARTITION BY region_name, year ORDER BY per_100k DESC NULLS LAST)::INT
    END AS region_rank
FROM (SELECT state, year, count(*) AS accidents FROM ${plans/silver_rows} GROUP BY ALL)
LEFT JOIN state_profiles USING (state)
