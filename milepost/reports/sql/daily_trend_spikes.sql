WITH days AS (
    SELECT state, start_time::DATE AS accident_date, count(*) AS accidents FROM ${plans/silver_rows} GROUP BY ALL
),
sums AS (
    SELECT
        today.*,
        sum(other.accidents) FILTER (today.accident_date - other.accident_date <= 6) AS this_week,
        sum(other.accidents) - today.accidents AS weeks_before
    FROM days AS today
    JOIN days AS other
        ON today.state IS NOT DISTINCT FROM other.state AND today.accident_date - other.accident_date BETWEEN 0 AND 28
    GROUP BY today.state, today.accident_date, today.accidents
)
SELECT
    state, accident_date, accidents, this_week / 7 AS mean_7d, weeks_before / 28 AS baseline_28d,
    accidents >= 5 AND accidents * 28 > 3 * weeks_before AS is_spike
FROM sums
