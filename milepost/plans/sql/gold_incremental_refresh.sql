WITH cleaned AS ${plans/silver_upsert}
SELECT * EXCLUDE (received_at), received_at IS NOT NULL AS refreshed FROM ${plans/gold_of_cleaned}
