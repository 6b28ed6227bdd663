WITH grades AS (
    SELECT id, received_at, max(severity) AS severity
    FROM accident_feed
    WHERE id IS NOT NULL AND severity BETWEEN 1 AND 4
    GROUP BY ALL
),
changes AS (
    SELECT * FROM grades QUALIFY severity IS DISTINCT FROM lag(severity) OVER (PARTITION BY id ORDER BY received_at)
)
SELECT
    id, row_number() OVER report::INT AS version_no, severity, received_at AS valid_from,
    lead(received_at) OVER report AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW report AS (PARTITION BY id ORDER BY received_at)
