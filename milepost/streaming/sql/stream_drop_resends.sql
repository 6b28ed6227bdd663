WITH copies AS (
    SELECT DISTINCT struct_pack(*COLUMNS(* EXCLUDE (received_at))) AS message, received_at FROM accident_feed
),
kept AS (
    SELECT * FROM copies
    WINDOW in_order AS (PARTITION BY message ORDER BY received_at)
    QUALIFY coalesce(received_at > lag(received_at) OVER in_order + INTERVAL 1 HOUR, true)
)
SELECT unnest(message), received_at FROM kept
