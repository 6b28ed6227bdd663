WITH streets AS (
    SELECT state, city, street, count(*) AS accidents, count(*) FILTER (severity >= 3) AS severe_accidents
    FROM ${plans/silver_rows}
    WHERE state <> '' AND city <> '' AND street <> ''
    GROUP BY ALL
)
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY accidents DESC, severe_accidents DESC, city, street)::INT
        AS street_rank,
    city, street, accidents, severe_accidents,
    accidents / sum(accidents) OVER (PARTITION BY state) AS state_share
FROM streets
QUALIFY street_rank <= 10
