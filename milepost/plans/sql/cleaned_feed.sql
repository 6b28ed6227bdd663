-- Every valid message of the feed, cleaned.
WITH records AS (SELECT * FROM accident_feed)
SELECT * EXCLUDE (received_at), received_at FROM ${plans/cleaned_records}
