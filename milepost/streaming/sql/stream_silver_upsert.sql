SELECT * FROM ${plans/cleaned_feed} AS message
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, start_time DESC, message) = 1
