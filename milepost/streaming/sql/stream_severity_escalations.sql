SELECT
    id, received_at, max(grade) OVER earlier AS old_severity, grade AS new_severity,
    min(received_at) OVER earlier AS first_received_at
FROM (
    SELECT id, received_at, max(severity) AS grade
    FROM accident_feed
    WHERE id IS NOT NULL AND severity BETWEEN 1 AND 4
    GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY id ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY new_severity > old_severity
